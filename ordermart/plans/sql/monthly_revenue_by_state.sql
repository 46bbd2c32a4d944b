-- include: _clean_orders
SELECT o.state, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS items, CAST(sum(coalesce(i.price, 0)) AS DECIMAL(38,2)) AS revenue
FROM order_state o JOIN items_d i ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
