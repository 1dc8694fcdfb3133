SELECT 'store_products' AS snapshot, id, count(*) AS listings,
       count(DISTINCT (id, title, category, price, description, image, rating)) AS distinct_listings,
       min(pos) AS first_pos
FROM store_products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'store_users', id, count(*),
       count(DISTINCT (id, email, username, name, address, phone)), min(pos)
FROM store_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
