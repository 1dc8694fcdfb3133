-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (ingested_at AT TIME ZONE 'UTC' AS ingested_at, processed_at AT TIME ZONE 'UTC' AS processed_at) FROM (
WITH t AS (SELECT order_id, user_id, CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day,
                  CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at, CAST(processed_at AS TIMESTAMPTZ) AS processed_at
           FROM raw_orders)
SELECT order_id, user_id, order_day, ingested_at, processed_at,
       CAST(floor((epoch_us(processed_at) - epoch_us(ingested_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM t
WHERE epoch_us(processed_at) - epoch_us(ingested_at) > CAST(3600000000 AS BIGINT)
) AS q
