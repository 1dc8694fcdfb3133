WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE)) AS DATE) AS order_month
           FROM raw_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT *, min(order_month) OVER (PARTITION BY user_id) AS first_month FROM m)
SELECT order_month, count(*) AS active_customers, count(*) FILTER (WHERE order_month > first_month) AS returning_customers,
       count(*) FILTER (WHERE order_month > first_month) / count(*)::DOUBLE AS repeat_share
FROM f GROUP BY order_month
