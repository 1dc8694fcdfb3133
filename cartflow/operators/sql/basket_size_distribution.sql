WITH r AS (SELECT order_id, count(*) AS total_items FROM raw_order_items GROUP BY order_id),
f AS (SELECT coalesce(r.total_items, 0) AS basket_lines FROM raw_orders o LEFT JOIN r ON o.order_id = r.order_id)
SELECT basket_lines, count(*) AS orders, count(*) / (SELECT count(*) FROM f)::DOUBLE AS share
FROM f GROUP BY basket_lines
