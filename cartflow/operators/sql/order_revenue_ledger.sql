WITH e AS (SELECT order_id, CAST(ingested_at AS TIMESTAMPTZ) AS t, total_amount_usd,
                  row_number() OVER (ORDER BY CAST(ingested_at AS TIMESTAMPTZ) NULLS FIRST, order_id NULLS FIRST,
                                     total_amount_usd NULLS FIRST) AS entry_no
           FROM raw_orders)
SELECT entry_no, order_id, t AT TIME ZONE 'UTC' AS ingested_at, total_amount_usd,
       CAST(coalesce(sum(CAST(round(total_amount_usd * 100) AS BIGINT)) OVER (ORDER BY entry_no), 0) AS DOUBLE) / 100.0::DOUBLE
           AS running_revenue_usd
FROM e
