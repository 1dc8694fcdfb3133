WITH k AS (
  SELECT 'fact_orders' AS model, 'order_id' AS column_name, order_id AS v FROM raw_orders
  UNION ALL SELECT 'dim_customers', 'user_id', CAST(user_id AS VARCHAR) FROM (SELECT DISTINCT user_id, user_name, user_email, user_city FROM raw_orders)
  UNION ALL SELECT 'dim_products', 'product_id', CAST(product_id AS VARCHAR) FROM (SELECT DISTINCT product_id, product_title, category FROM raw_order_items)
  UNION ALL SELECT 'kpi_daily_revenue', 'order_day', CAST(d AS VARCHAR) FROM (SELECT DISTINCT CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS d FROM raw_orders)),
n AS (SELECT model, column_name, v, count(*) AS n FROM k GROUP BY ALL)
SELECT model, column_name, 'not_null' AS test, CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS failures FROM n GROUP BY ALL
UNION ALL SELECT model, column_name, 'unique', count(*) FILTER (WHERE v IS NOT NULL AND n > 1) FROM n GROUP BY ALL
UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships', count(*) FROM raw_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
