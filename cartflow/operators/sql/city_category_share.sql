WITH h AS (SELECT order_id, user_city, order_date FROM (SELECT order_id, user_id, user_name, user_email, user_city, order_date, total_amount_usd, total_amount_inr,
       currency_rate_usd_inr, ingested_at, processed_at, count(*) OVER (PARTITION BY order_id) AS copies,
       row_number() OVER (PARTITION BY order_id ORDER BY CAST(processed_at AS TIMESTAMPTZ) DESC NULLS LAST,
         CAST(ingested_at AS TIMESTAMPTZ) DESC NULLS LAST, total_amount_usd DESC NULLS LAST,
         user_city DESC NULLS LAST, user_name DESC NULLS LAST, user_email DESC NULLS LAST,
         order_date DESC NULLS LAST, user_id DESC NULLS LAST, total_amount_inr DESC NULLS LAST,
         currency_rate_usd_inr DESC NULLS LAST) AS rn
  FROM raw_orders WHERE order_id IS NOT NULL) r WHERE rn = 1),
i AS (SELECT i.*, h.user_city, h.order_date FROM raw_order_items i LEFT JOIN h ON i.order_id = h.order_id),
g AS (SELECT user_city, category, sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS c FROM i GROUP BY 1, 2)
SELECT user_city, category, CAST(c AS DOUBLE) / 100.0::DOUBLE AS revenue_usd,
       round((CAST(c AS DOUBLE) / 100.0::DOUBLE) * 100
             / NULLIF(CAST(sum(c) OVER (PARTITION BY user_city) AS DOUBLE) / 100.0::DOUBLE, 0) * 100) / 100 AS pct_of_city
FROM g
