WITH m AS (SELECT DISTINCT user_id, date_trunc('month', CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE)) AS month
           FROM raw_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM m JOIN c USING (user_id) JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
