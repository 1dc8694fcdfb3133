-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (ingest_hour AT TIME ZONE 'UTC' AS ingest_hour) FROM (
SELECT date_trunc('hour', CAST(ingested_at AS TIMESTAMPTZ)) AS ingest_hour, count(*) AS header_rows,
       count(DISTINCT order_id) AS orders, CAST(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS revenue_usd
FROM raw_orders GROUP BY 1
) AS q
