-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at) FROM (
WITH e AS (SELECT fetched_at, unnest(map_keys(rates)) AS currency, unnest(map_values(rates)) AS rate FROM fx_quotes),
l AS (SELECT *, lag(rate) OVER (PARTITION BY currency ORDER BY fetched_at) AS prev_rate FROM e)
SELECT fetched_at, currency, rate, prev_rate,
       CASE WHEN prev_rate <> 0 THEN (rate - prev_rate) / prev_rate * 100 END AS pct_change
FROM l
) AS q
