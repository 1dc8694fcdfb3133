WITH k AS (
  SELECT product_id, product_title, category,
         CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd
  FROM raw_order_items GROUP BY product_id, product_title, category)
SELECT product_id, product_title, total_revenue_usd
FROM k
ORDER BY total_revenue_usd DESC NULLS LAST, product_id ASC NULLS FIRST,
         product_title ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT 10
