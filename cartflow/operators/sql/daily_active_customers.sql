WITH d AS (SELECT DISTINCT user_id, CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS order_day
           FROM raw_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT user_id, min(order_day) AS first_day FROM d GROUP BY user_id)
SELECT d.order_day, count(*) AS customers, count(*) FILTER (WHERE d.order_day = f.first_day) AS new_customers
FROM d JOIN f USING (user_id) GROUP BY d.order_day
