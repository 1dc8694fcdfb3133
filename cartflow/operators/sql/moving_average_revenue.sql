WITH d AS (SELECT CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day,
                  sum(CAST(round(total_amount_usd * 100) AS BIGINT)) AS c
           FROM raw_orders WHERE order_date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS DATE) AS order_day FROM d),
f AS (SELECT s.order_day, coalesce(d.c, 0) AS c FROM s LEFT JOIN d ON s.order_day = d.order_day)
SELECT order_day, CAST(c AS DOUBLE) / 100.0::DOUBLE AS revenue_usd,
       CAST(sum(c) OVER w AS DOUBLE) / 100.0::DOUBLE / count(*) OVER w AS avg_7d_usd
FROM f
WINDOW w AS (ORDER BY order_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
