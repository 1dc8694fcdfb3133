-- Instants are returned as UTC wall-clock timestamps.
SELECT * REPLACE (publish_time AT TIME ZONE 'UTC' AS publish_time) FROM (
SELECT message_id, any_value(publish_time) AS publish_time, any_value(data) AS data, count(*) AS deliveries
FROM order_messages GROUP BY message_id
) AS q
