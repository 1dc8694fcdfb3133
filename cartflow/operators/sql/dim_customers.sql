SELECT DISTINCT user_id, user_name, user_email, user_city FROM raw_orders
