-- Change against the previous day that had orders, oldest first.
WITH d AS (SELECT CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day, CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd FROM raw_orders GROUP BY 1),
l AS (SELECT order_day, total_revenue_usd,
             lag(total_revenue_usd) OVER (ORDER BY order_day ASC NULLS FIRST) AS prev_day_revenue
      FROM d)
SELECT order_day, total_revenue_usd, prev_day_revenue,
       round((total_revenue_usd - prev_day_revenue) / NULLIF(prev_day_revenue, 0) * 100 * 100) / 100 AS pct_change
FROM l
ORDER BY order_day ASC NULLS FIRST
