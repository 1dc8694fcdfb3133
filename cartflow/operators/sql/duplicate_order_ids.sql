WITH h AS (
  SELECT order_id, count(*) AS header_rows,
         count(DISTINCT (order_id, user_id, user_name, user_email, user_city, order_date, total_amount_usd,
                         total_amount_inr, currency_rate_usd_inr, ingested_at, processed_at)) AS distinct_header_rows
  FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2),
i AS (SELECT order_id, count(*) AS item_rows FROM raw_order_items GROUP BY order_id)
SELECT h.order_id, h.header_rows, h.distinct_header_rows, coalesce(i.item_rows, 0) AS item_rows
FROM h LEFT JOIN i ON h.order_id = i.order_id
