-- Top five spenders by name and city (not by user id).
SELECT user_name, user_city, count(DISTINCT order_id) AS total_orders,
       CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_spend_usd
FROM raw_orders
GROUP BY user_name, user_city
ORDER BY total_spend_usd DESC NULLS LAST, user_name ASC NULLS FIRST, user_city ASC NULLS FIRST
LIMIT 5
