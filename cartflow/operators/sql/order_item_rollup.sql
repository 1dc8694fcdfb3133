-- Per order id: item lines, units and the exact-cents item total.
SELECT order_id,
       count(*) AS total_items,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS calculated_total_usd
FROM raw_order_items
GROUP BY order_id
