-- Daily revenue of the events built from polled carts.  Line totals, order totals and INR
-- totals round like Python's round(x, 2) (printf rounds the exact binary value half to even);
-- the order total adds the rounded line totals left to right.
WITH p AS (SELECT id, arg_min(price, pos) AS price FROM store_products WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT coalesce(arg_max(element_at(rates, 'INR')[1], fetched_at), 83.0) AS rate FROM fx_quotes),
c AS (SELECT row_number() OVER () AS rid, id, date, products, polled_at FROM cart_polls),
x AS (SELECT rid, products, unnest(generate_series(1, len(products))) AS i FROM c WHERE len(products) > 0),
l AS (SELECT rid, i, products[i].productId AS pid, products[i].quantity AS q FROM x),
priced AS (SELECT l.rid, l.i, CAST(printf('%.2f', l.q * coalesce(p.price, 0.0)) AS DOUBLE) AS t
           FROM l LEFT JOIN p ON l.pid = p.id),
s AS (SELECT rid, CASE WHEN count(t) = 0 THEN 0.0
                       ELSE list_reduce(list(t ORDER BY i) FILTER (WHERE t IS NOT NULL), lambda a, b: a + b) END AS s
      FROM priced GROUP BY rid),
e AS (SELECT 'ORD-' || CAST(c.id AS VARCHAR) || '-' || CAST(CAST(floor(epoch(c.polled_at)) AS BIGINT) AS VARCHAR) AS order_id,
             coalesce(c.date, strftime(c.polled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')) AS order_date,
             coalesce(s.s, 0.0) AS s, r.rate
      FROM c LEFT JOIN s ON c.rid = s.rid CROSS JOIN r),
f AS (SELECT order_id, order_date, CAST(printf('%.2f', s) AS DOUBLE) AS usd,
             CAST(printf('%.2f', s * rate) AS DOUBLE) AS inr FROM e)
SELECT CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(CAST(round(usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd,
       CAST(sum(CAST(round(inr * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_inr,
       CAST(sum(CAST(round(usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE / NULLIF(count(usd), 0) AS avg_order_value_usd
FROM f
GROUP BY 1
ORDER BY order_day DESC NULLS LAST
