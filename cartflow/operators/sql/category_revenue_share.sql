WITH k AS (
  SELECT category, CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd
  FROM raw_order_items GROUP BY category),
c AS (
  SELECT category, CAST(sum(CAST(round(total_revenue_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS category_revenue
  FROM k GROUP BY category),
t AS (SELECT CAST(sum(CAST(round(category_revenue * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total FROM c)
SELECT category, category_revenue,
       round(category_revenue * 100 / NULLIF(t.total, 0) * 100) / 100 AS pct_of_total_revenue
FROM c, t
ORDER BY category_revenue DESC NULLS LAST
