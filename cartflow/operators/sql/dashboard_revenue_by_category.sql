SELECT category, CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd
FROM raw_order_items
GROUP BY category
ORDER BY total_revenue_usd DESC NULLS LAST, category ASC NULLS FIRST
