SELECT o.order_id, count(*) AS header_rows, max(o.total_amount_usd) AS total_amount_usd
FROM raw_orders o
WHERE o.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id)
GROUP BY o.order_id
