-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (polled_at AT TIME ZONE 'UTC' AS polled_at) FROM (
WITH u AS (SELECT DISTINCT id FROM store_users WHERE id IS NOT NULL),
p AS (SELECT DISTINCT id FROM store_products WHERE id IS NOT NULL),
c AS (SELECT polled_at, count(*) AS carts, count(*) FILTER (WHERE len(products) = 0) AS empty_carts,
             count(*) FILTER (WHERE userId IS NULL OR userId NOT IN (SELECT id FROM u)) AS unknown_user_carts,
             CAST(sum(len(products)) AS BIGINT) AS lines
      FROM cart_polls GROUP BY polled_at),
l AS (SELECT polled_at, unnest(products) AS line FROM cart_polls),
m AS (SELECT polled_at, count(*) FILTER (WHERE line.productId IS NULL OR line.productId NOT IN (SELECT id FROM p))
             AS unknown_product_lines FROM l GROUP BY polled_at)
SELECT c.polled_at, carts, empty_carts, unknown_user_carts, lines, coalesce(unknown_product_lines, 0) AS unknown_product_lines
FROM c LEFT JOIN m ON c.polled_at = m.polled_at
) AS q
