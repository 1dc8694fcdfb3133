-- The rate of an order is that of the latest quote at its time; printf rounds like the producer.
WITH o AS (SELECT CAST(order_date AS TIMESTAMPTZ) AS placed, total_amount_usd AS usd, total_amount_inr AS inr FROM raw_orders),
q AS (SELECT fetched_at, coalesce(rates['INR'], 83.0::DOUBLE) AS rate FROM fx_quotes),
r AS (SELECT o.*, coalesce(q.rate, 83.0::DOUBLE) AS rate FROM o ASOF LEFT JOIN q ON o.placed >= q.fetched_at),
d AS (SELECT CAST(placed AT TIME ZONE 'UTC' AS DATE) AS order_day, sum(CAST(round(inr * 100) AS BIGINT)) AS stated,
             sum(CAST(round(CAST(printf('%.2f', usd * rate) AS DOUBLE) * 100) AS BIGINT)) AS restated FROM r GROUP BY order_day)
SELECT order_day, CAST(stated AS DOUBLE) / 100.0::DOUBLE AS stated_inr, CAST(restated AS DOUBLE) / 100.0::DOUBLE AS restated_inr,
       CAST(restated - stated AS DOUBLE) / 100.0::DOUBLE AS difference_inr FROM d
