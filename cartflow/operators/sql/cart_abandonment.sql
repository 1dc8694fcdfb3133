WITH last AS (SELECT id, max(polled_at) AS at FROM cart_feed GROUP BY id),
gone AS (SELECT l.id, CAST(l.at AT TIME ZONE 'UTC' AS DATE) AS left_day, min(c.userId) AS user_id
         FROM last l JOIN cart_feed c ON c.id = l.id AND c.polled_at = l.at
         WHERE l.at < (SELECT max(polled_at) FROM cart_feed) GROUP BY ALL),
landed AS (SELECT DISTINCT regexp_extract(order_id, '^ORD-(-?[0-9]+)-[0-9]+$', 1) AS cart FROM cart_feed_orders)
SELECT left_day, user_id, count(*) AS left_carts,
       count(*) FILTER (WHERE CAST(id AS VARCHAR) NOT IN (SELECT cart FROM landed WHERE cart IS NOT NULL)) AS abandoned_carts
FROM gone GROUP BY left_day, user_id
