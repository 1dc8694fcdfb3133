-- Raw order items, unchanged.
SELECT order_id, product_id, product_title, category, quantity, unit_price_usd, total_price_usd
FROM raw_order_items
