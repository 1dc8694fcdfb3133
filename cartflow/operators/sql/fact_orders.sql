-- Every staged header with its item rollup; orders without items keep nulls.
-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (order_date AT TIME ZONE 'UTC' AS order_date, ingested_at AT TIME ZONE 'UTC' AS ingested_at, processed_at AT TIME ZONE 'UTC' AS processed_at) FROM (
WITH r AS (
  SELECT order_id, count(*) AS total_items, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(CAST(round(total_price_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS calculated_total_usd
  FROM raw_order_items GROUP BY order_id)
SELECT o.order_id, o.user_id, o.user_name, o.user_city, CAST(o.order_date AS TIMESTAMPTZ) AS order_date,
       o.total_amount_usd, o.total_amount_inr, o.currency_rate_usd_inr,
       r.total_items, r.total_quantity, r.calculated_total_usd,
       CAST(o.ingested_at AS TIMESTAMPTZ) AS ingested_at, CAST(o.processed_at AS TIMESTAMPTZ) AS processed_at
FROM raw_orders o LEFT JOIN r ON o.order_id = r.order_id
) AS q
