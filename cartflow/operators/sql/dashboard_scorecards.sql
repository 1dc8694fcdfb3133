SELECT CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_revenue_usd,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE
         / NULLIF(count(total_amount_usd), 0) AS avg_order_value_usd
FROM raw_orders
