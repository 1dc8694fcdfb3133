-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (polled_at AT TIME ZONE 'UTC' AS polled_at) FROM (
WITH lines AS (
  SELECT id, polled_at, products, unnest(generate_series(1, len(products))) AS i
  FROM cart_polls WHERE len(products) > 0)
SELECT id AS cart_id, polled_at, CAST(i - 1 AS INTEGER) AS line_pos,
       products[i].productId AS product_id, products[i].quantity AS quantity
FROM lines
UNION ALL
SELECT id, polled_at, NULL, NULL, NULL FROM cart_polls WHERE len(products) = 0
) AS q
