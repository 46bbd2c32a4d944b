-- include: _clean_orders
, c AS (
    SELECT state, count(*) AS delivered,
           count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS late
    FROM order_state
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL
    GROUP BY 1
)
SELECT state, CAST(delivered AS BIGINT) AS delivered, CAST(late AS BIGINT) AS late,
       ((2 * late * 10000 + delivered) // (2 * delivered)) / 10000.0 AS late_rate
FROM c
