SELECT product_title, category, count(DISTINCT order_id) AS num_orders_containing_product,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold
FROM raw_order_items
GROUP BY product_title, category
ORDER BY num_orders_containing_product DESC, product_title ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT 10
