SELECT currency_rate_usd_inr AS rate_usd_inr, count(*) AS header_rows, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS revenue_usd,
       CAST(sum(CAST(round(total_amount_inr * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS revenue_inr,
       count(*) FILTER (WHERE abs(total_amount_inr - total_amount_usd * currency_rate_usd_inr)
                              > greatest(0.01, abs(total_amount_usd) * 0.0001)) AS inconsistent_rows
FROM raw_orders GROUP BY currency_rate_usd_inr
