WITH h AS (SELECT order_id, coalesce(sum(CAST(round(total_amount_usd * 100) AS BIGINT)), 0) AS cents FROM raw_orders GROUP BY order_id),
i AS (SELECT order_id, coalesce(sum(CAST(round(total_price_usd * 100) AS BIGINT)), 0) AS cents FROM raw_order_items GROUP BY order_id),
ids AS (SELECT order_id FROM h UNION SELECT order_id FROM i),
o AS (SELECT CASE WHEN ids.order_id IS NULL THEN 'no_order_id' WHEN h.cents IS NULL THEN 'no_header'
                  WHEN i.cents IS NULL THEN 'no_items' WHEN h.cents <> i.cents THEN 'totals_differ' ELSE 'agree' END AS cause,
             ids.order_id, coalesce(h.cents, 0) AS h, coalesce(i.cents, 0) AS i
      FROM ids LEFT JOIN h ON h.order_id IS NOT DISTINCT FROM ids.order_id LEFT JOIN i ON i.order_id IS NOT DISTINCT FROM ids.order_id)
SELECT cause, count(order_id) AS order_ids, CAST(coalesce(sum(h), 0) AS DOUBLE) / 100.0::DOUBLE AS header_revenue_usd,
       CAST(coalesce(sum(i), 0) AS DOUBLE) / 100.0::DOUBLE AS item_revenue_usd,
       CAST(coalesce(sum(h) - sum(i), 0) AS DOUBLE) / 100.0::DOUBLE AS gap_usd
FROM (VALUES ('no_order_id'), ('no_header'), ('no_items'), ('totals_differ'), ('agree')) c(cause) LEFT JOIN o USING (cause)
GROUP BY cause
