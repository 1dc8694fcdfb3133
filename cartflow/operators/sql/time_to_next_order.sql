WITH d AS (SELECT DISTINCT user_id, CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS day
           FROM raw_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
w AS (SELECT day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next_day, max(day) OVER () AS latest FROM d),
n AS (SELECT coalesce(next_day, latest) - day AS days, count(*) AS waits, count(next_day) AS returned FROM w GROUP BY 1),
r AS (SELECT days, sum(waits) OVER (ORDER BY days DESC) AS at_risk, returned FROM n)
SELECT CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS still_waiting
FROM r WHERE returned > 0
