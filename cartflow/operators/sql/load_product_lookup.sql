SELECT id, arg_min(pos, pos) AS pos, arg_min(title, pos) AS title, arg_min(category, pos) AS category,
       arg_min(price, pos) AS price
FROM store_products WHERE id IS NOT NULL GROUP BY id
