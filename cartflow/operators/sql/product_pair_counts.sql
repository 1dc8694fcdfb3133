WITH b AS (SELECT DISTINCT order_id, product_id FROM raw_order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
