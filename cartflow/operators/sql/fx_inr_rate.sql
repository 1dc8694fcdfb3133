-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at) FROM (
SELECT max(fetched_at) AS fetched_at,
       coalesce(arg_max(element_at(rates, 'INR')[1], fetched_at), 83.0) AS rate_usd_inr
FROM fx_quotes
) AS q
