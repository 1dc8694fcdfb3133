SELECT user_city, count(DISTINCT order_id) AS total_orders,
       round(CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE
             / NULLIF(count(total_amount_usd), 0) * 100) / 100 AS avg_order_value_usd
FROM raw_orders
GROUP BY user_city
ORDER BY avg_order_value_usd DESC NULLS LAST
