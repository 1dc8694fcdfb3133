-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (first_ingested AT TIME ZONE 'UTC' AS first_ingested, last_ingested AT TIME ZONE 'UTC' AS last_ingested) FROM (
SELECT CAST(regexp_extract(order_id, '^ORD-([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS cart_id,
       count(*) AS header_rows, count(DISTINCT order_id) AS order_ids,
       count(DISTINCT total_amount_usd) AS distinct_totals,
       min(CAST(ingested_at AS TIMESTAMPTZ)) AS first_ingested,
       max(CAST(ingested_at AS TIMESTAMPTZ)) AS last_ingested
FROM raw_orders
WHERE regexp_matches(order_id, '^ORD-([0-9]+)-([0-9]+)$')
GROUP BY 1
) AS q
