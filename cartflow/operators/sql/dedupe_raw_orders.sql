-- One current header per order id: latest processed_at, then the listed tie-breakers.
WITH r AS (SELECT order_id, user_id, user_name, user_email, user_city, order_date, total_amount_usd, total_amount_inr,
       currency_rate_usd_inr, ingested_at, processed_at, count(*) OVER (PARTITION BY order_id) AS copies,
       row_number() OVER (PARTITION BY order_id ORDER BY CAST(processed_at AS TIMESTAMPTZ) DESC NULLS LAST,
         CAST(ingested_at AS TIMESTAMPTZ) DESC NULLS LAST, total_amount_usd DESC NULLS LAST,
         user_city DESC NULLS LAST, user_name DESC NULLS LAST, user_email DESC NULLS LAST,
         order_date DESC NULLS LAST, user_id DESC NULLS LAST, total_amount_inr DESC NULLS LAST,
         currency_rate_usd_inr DESC NULLS LAST) AS rn
  FROM raw_orders WHERE order_id IS NOT NULL)
SELECT order_id, user_id, user_name, user_email, user_city, order_date, total_amount_usd, total_amount_inr,
       currency_rate_usd_inr, ingested_at, processed_at, copies
FROM r WHERE rn = 1
