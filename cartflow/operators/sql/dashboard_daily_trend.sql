SELECT order_day, total_revenue_usd FROM (SELECT CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day, CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd FROM raw_orders GROUP BY 1) d ORDER BY order_day ASC NULLS FIRST
