SELECT category,
       CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       count(DISTINCT order_id) AS total_orders
FROM raw_order_items
GROUP BY category
ORDER BY total_revenue_usd DESC NULLS LAST
