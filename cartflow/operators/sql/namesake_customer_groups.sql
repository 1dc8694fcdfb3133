SELECT user_name, user_city, count(DISTINCT user_id) AS user_ids, count(DISTINCT order_id) AS orders,
       list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)) AS user_id_list
FROM raw_orders
GROUP BY user_name, user_city
HAVING count(DISTINCT user_id) >= 2
