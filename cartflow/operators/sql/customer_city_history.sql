-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to) FROM (
WITH r AS (SELECT user_id, user_city, CAST(ingested_at AS TIMESTAMPTZ) AS ts FROM raw_orders
           WHERE user_city IS NOT NULL AND ingested_at IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(user_city) OVER w IS NULL OR lag(user_city) OVER w <> user_city THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, user_city)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, user_city ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM f),
g AS (SELECT user_id, spell, arg_min(user_city, ts) AS user_city, min(ts) AS valid_from, count(*) AS orders
      FROM n GROUP BY user_id, spell)
SELECT user_id, user_city, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY spell) AS valid_to, orders
FROM g
) AS q
