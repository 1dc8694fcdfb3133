WITH d AS (
  SELECT user_id, CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day,
         count(DISTINCT order_id) AS day_orders,
         sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS c
  FROM raw_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT user_id, order_day, day_orders, CAST(c AS DOUBLE) / 100.0::DOUBLE AS day_spend_usd,
       CAST(sum(c) OVER (PARTITION BY user_id ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / 100.0::DOUBLE AS cumulative_spend_usd
FROM d
