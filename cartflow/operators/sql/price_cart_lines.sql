-- Line totals round like Python's round(x, 2): printf rounds the exact binary value half to even.
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (polled_at AT TIME ZONE 'UTC' AS polled_at) FROM (
WITH p AS (SELECT id, arg_min(title, pos) AS title, arg_min(category, pos) AS category, arg_min(price, pos) AS price
           FROM store_products WHERE id IS NOT NULL GROUP BY id),
lines AS (
  SELECT id, polled_at, products, unnest(generate_series(1, len(products))) AS i
  FROM cart_polls WHERE len(products) > 0),
l AS (SELECT id AS cart_id, polled_at, CAST(i - 1 AS INTEGER) AS line_pos,
             products[i].productId AS product_id, products[i].quantity AS quantity FROM lines)
SELECT l.cart_id, l.polled_at, l.line_pos, l.product_id,
       coalesce(p.title, 'unknown') AS product_title, coalesce(p.category, 'unknown') AS category,
       l.quantity, coalesce(p.price, 0.0) AS unit_price_usd,
       CAST(printf('%.2f', l.quantity * coalesce(p.price, 0.0)) AS DOUBLE) AS total_price_usd
FROM l LEFT JOIN p ON l.product_id = p.id
) AS q
