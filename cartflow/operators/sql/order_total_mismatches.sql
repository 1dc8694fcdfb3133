WITH r AS (SELECT order_id, count(*) AS total_items, CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS calculated_total_usd
           FROM raw_order_items GROUP BY order_id)
SELECT o.order_id, o.total_amount_usd, r.calculated_total_usd, r.total_items,
       round((o.total_amount_usd - r.calculated_total_usd) * 100) / 100 AS difference_usd
FROM raw_orders o JOIN r ON o.order_id = r.order_id
WHERE o.total_amount_usd IS NOT NULL AND r.calculated_total_usd IS NOT NULL
  AND abs(CAST(round(o.total_amount_usd * 100) AS BIGINT) - CAST(round(r.calculated_total_usd * 100) AS BIGINT)) >= 1
