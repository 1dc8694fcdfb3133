WITH p AS (SELECT id, arg_min(price, pos) AS price FROM store_products WHERE id IS NOT NULL GROUP BY id)
SELECT i.product_id, i.unit_price_usd, any_value(p.price) AS catalogue_price, count(*) AS lines
FROM raw_order_items i JOIN p ON i.product_id = p.id
WHERE i.unit_price_usd IS NULL OR p.price IS NULL OR i.unit_price_usd <> p.price
GROUP BY i.product_id, i.unit_price_usd
