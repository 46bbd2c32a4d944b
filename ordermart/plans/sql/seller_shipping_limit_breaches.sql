-- include: _clean_orders
, c AS (
    SELECT i.seller_id, count(*) AS items,
           count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS breaches
    FROM items_d i JOIN current_orders o ON o.order_id = i.order_id
    WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
    GROUP BY 1
)
SELECT seller_id, CAST(items AS BIGINT) AS items, CAST(breaches AS BIGINT) AS breaches,
       ((2 * breaches * 10000 + items) // (2 * items)) / 10000.0 AS breach_rate
FROM c
