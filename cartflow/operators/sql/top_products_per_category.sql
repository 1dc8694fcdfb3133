WITH g AS (SELECT category, product_id, CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS revenue_usd, CAST(sum(quantity) AS BIGINT) AS units
           FROM raw_order_items GROUP BY category, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue_usd DESC NULLS LAST, product_id ASC NULLS FIRST) AS rank
      FROM g)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue_usd, units FROM r WHERE rank <= 3
