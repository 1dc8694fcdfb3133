WITH d AS (SELECT CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day, CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd FROM raw_orders GROUP BY 1)
SELECT order_day, total_revenue_usd,
       CAST(sum(CAST(round(total_revenue_usd * 100) AS BIGINT)) OVER (ORDER BY order_day ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100.0::DOUBLE AS cumulative_revenue_usd
FROM d
ORDER BY order_day ASC NULLS FIRST
