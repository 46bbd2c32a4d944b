-- include: _clean_orders
, w AS (
    SELECT product_id, min(product_weight_g) AS weight_g FROM products WHERE product_weight_g > 0 GROUP BY 1
),
r AS (
    SELECT coalesce(ss.state, 'UNKNOWN') AS seller_state, o.state AS customer_state, i.freight_value, w.weight_g
    FROM items_d i
    JOIN w ON w.product_id = i.product_id
    JOIN order_state o ON o.order_id = i.order_id
    LEFT JOIN seller_state ss ON ss.seller_id = i.seller_id
    WHERE i.freight_value IS NOT NULL
)
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight,
       sum(weight_g) / 1000.0 AS weight_kg,
       CAST(sum(freight_value) AS DOUBLE) / (sum(weight_g) / 1000.0) AS freight_per_kg
FROM r
GROUP BY 1, 2
