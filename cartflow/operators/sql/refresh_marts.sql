SELECT 'dim_customers' AS mart, (SELECT count(*) FROM (SELECT DISTINCT user_id, user_name, user_email, user_city FROM raw_orders)) AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_title, category FROM raw_order_items))
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM raw_orders)
UNION ALL SELECT 'kpi_daily_revenue', (SELECT count(DISTINCT CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE))
                                       + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) FROM raw_orders)
UNION ALL SELECT 'kpi_top_products', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_title, category FROM raw_order_items))
UNION ALL SELECT 'kpi_category_revenue', (SELECT count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FROM raw_order_items)
