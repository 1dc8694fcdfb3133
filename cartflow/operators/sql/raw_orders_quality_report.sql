-- One row per raw_orders column; blanks are texts made only of Python-style white space.
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_full_match(order_id, '[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]*')) AS BIGINT) AS blank_rows, CAST(0 AS BIGINT) AS bad_time_rows,
       CAST(0 AS BIGINT) AS negative_rows, count(DISTINCT order_id) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS blank_rows, CAST(0 AS BIGINT) AS bad_time_rows,
       CAST(count(*) FILTER (WHERE user_id < 0) AS BIGINT) AS negative_rows, count(DISTINCT user_id) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'user_name' AS column_name, count(*) FILTER (WHERE user_name IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE user_name IS NOT NULL AND regexp_full_match(user_name, '[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]*')) AS BIGINT) AS blank_rows, CAST(0 AS BIGINT) AS bad_time_rows,
       CAST(0 AS BIGINT) AS negative_rows, count(DISTINCT user_name) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'user_email' AS column_name, count(*) FILTER (WHERE user_email IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE user_email IS NOT NULL AND regexp_full_match(user_email, '[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]*')) AS BIGINT) AS blank_rows, CAST(0 AS BIGINT) AS bad_time_rows,
       CAST(0 AS BIGINT) AS negative_rows, count(DISTINCT user_email) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'user_city' AS column_name, count(*) FILTER (WHERE user_city IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE user_city IS NOT NULL AND regexp_full_match(user_city, '[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]*')) AS BIGINT) AS blank_rows, CAST(0 AS BIGINT) AS bad_time_rows,
       CAST(0 AS BIGINT) AS negative_rows, count(DISTINCT user_city) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE order_date IS NOT NULL AND regexp_full_match(order_date, '[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]*')) AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE order_date IS NOT NULL AND try_cast(order_date AS TIMESTAMPTZ) IS NULL) AS BIGINT) AS bad_time_rows,
       CAST(0 AS BIGINT) AS negative_rows, count(DISTINCT order_date) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'total_amount_usd' AS column_name, count(*) FILTER (WHERE total_amount_usd IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS blank_rows, CAST(0 AS BIGINT) AS bad_time_rows,
       CAST(count(*) FILTER (WHERE total_amount_usd < 0) AS BIGINT) AS negative_rows, count(DISTINCT total_amount_usd) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'total_amount_inr' AS column_name, count(*) FILTER (WHERE total_amount_inr IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS blank_rows, CAST(0 AS BIGINT) AS bad_time_rows,
       CAST(count(*) FILTER (WHERE total_amount_inr < 0) AS BIGINT) AS negative_rows, count(DISTINCT total_amount_inr) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'currency_rate_usd_inr' AS column_name, count(*) FILTER (WHERE currency_rate_usd_inr IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS blank_rows, CAST(0 AS BIGINT) AS bad_time_rows,
       CAST(count(*) FILTER (WHERE currency_rate_usd_inr < 0) AS BIGINT) AS negative_rows, count(DISTINCT currency_rate_usd_inr) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE ingested_at IS NOT NULL AND regexp_full_match(ingested_at, '[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]*')) AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE ingested_at IS NOT NULL AND try_cast(ingested_at AS TIMESTAMPTZ) IS NULL) AS BIGINT) AS bad_time_rows,
       CAST(0 AS BIGINT) AS negative_rows, count(DISTINCT ingested_at) AS distinct_values
FROM raw_orders
UNION ALL
SELECT 'processed_at' AS column_name, count(*) FILTER (WHERE processed_at IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE processed_at IS NOT NULL AND regexp_full_match(processed_at, '[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]*')) AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE processed_at IS NOT NULL AND try_cast(processed_at AS TIMESTAMPTZ) IS NULL) AS BIGINT) AS bad_time_rows,
       CAST(0 AS BIGINT) AS negative_rows, count(DISTINCT processed_at) AS distinct_values
FROM raw_orders
