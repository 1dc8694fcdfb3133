SELECT DISTINCT product_id, product_title, category FROM raw_order_items
