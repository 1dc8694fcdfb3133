SELECT i.order_id, count(*) AS item_rows, CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS revenue_usd
FROM raw_order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
GROUP BY i.order_id
