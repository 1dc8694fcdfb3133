-- Raw orders with the three time texts typed as instants (UTC session).
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (order_date AT TIME ZONE 'UTC' AS order_date, ingested_at AT TIME ZONE 'UTC' AS ingested_at, processed_at AT TIME ZONE 'UTC' AS processed_at) FROM (
SELECT order_id, user_id, user_name, user_email, user_city,
       CAST(order_date AS TIMESTAMPTZ) AS order_date,
       total_amount_usd, total_amount_inr, currency_rate_usd_inr,
       CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at,
       CAST(processed_at AS TIMESTAMPTZ) AS processed_at
FROM raw_orders
) AS q
