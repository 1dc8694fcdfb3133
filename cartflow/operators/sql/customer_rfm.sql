WITH t AS (SELECT *, CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day FROM raw_orders WHERE user_id IS NOT NULL)
SELECT user_id, min(order_day) AS first_order_day, max(order_day) AS last_order_day,
       CAST(DATE '2026-01-01' - max(order_day) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS orders, CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS spend_usd
FROM t GROUP BY user_id
