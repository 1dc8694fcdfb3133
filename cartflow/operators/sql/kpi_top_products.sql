SELECT product_id, product_title, category,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd,
       count(DISTINCT order_id) AS times_ordered
FROM raw_order_items
GROUP BY product_id, product_title, category
ORDER BY total_revenue_usd DESC NULLS LAST
