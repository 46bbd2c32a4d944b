-- include: _clean_orders
, d AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
           date_diff('day', CAST(order_delivered_customer_date AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS days_early
    FROM current_orders
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
      AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
c AS (
    SELECT month, count(*) AS n, count(*) FILTER (WHERE days_early >= 0) AS on_time, avg(days_early) AS avg_days_early
    FROM d GROUP BY 1
)
SELECT month, CAST(n AS BIGINT) AS delivered, CAST(on_time AS BIGINT) AS on_time,
       ((2 * on_time * 10000 + n) // (2 * n)) / 10000.0 AS on_time_share,
       CAST(avg_days_early AS DOUBLE) AS avg_days_early
FROM c
