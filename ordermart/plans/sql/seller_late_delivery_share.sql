-- include: _clean_orders
, d AS (
    SELECT order_id,
           date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days_late
    FROM current_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL
),
c AS (
    SELECT i.seller_id, count(*) AS n,
           count(*) FILTER (WHERE d.days_late > 0) AS late,
           avg(d.days_late) FILTER (WHERE d.days_late > 0) AS avg_days_late
    FROM items_d i JOIN d ON d.order_id = i.order_id
    GROUP BY 1
)
SELECT seller_id, CAST(n AS BIGINT) AS delivered_items, CAST(late AS BIGINT) AS late_items,
       ((2 * late * 10000 + n) // (2 * n)) / 10000.0 AS late_share,
       CAST(avg_days_late AS DOUBLE) AS avg_days_late
FROM c
