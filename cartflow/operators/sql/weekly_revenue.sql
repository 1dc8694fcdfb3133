SELECT CAST(date_trunc('week', CAST(order_date AS TIMESTAMPTZ)) AS DATE) AS week_start,
       count(DISTINCT order_id) AS orders, CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS revenue_usd
FROM raw_orders GROUP BY 1
