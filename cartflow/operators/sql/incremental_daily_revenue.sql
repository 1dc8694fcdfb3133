-- Revenue per UTC calendar day of order_date, newest first.
SELECT CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd,
       CAST(sum(CAST(round(total_amount_inr * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_inr,
       CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE
         / NULLIF(count(total_amount_usd), 0) AS avg_order_value_usd
FROM raw_orders
GROUP BY 1
ORDER BY order_day DESC NULLS LAST
