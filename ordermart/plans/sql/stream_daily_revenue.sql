WITH pt AS (
    SELECT order_id, min(order_purchase_timestamp) AS purchase_time FROM customer_orders GROUP BY 1
)
SELECT CAST(pt.purchase_time AS DATE) AS purchase_date, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(coalesce(i.price, 0)) AS DECIMAL(38,2)) AS revenue
FROM order_items i JOIN pt ON pt.order_id = i.order_id
WHERE pt.purchase_time IS NOT NULL
GROUP BY 1
