-- include: _clean_orders
SELECT year(o.order_purchase_timestamp) AS year, o.state, coalesce(pc.category, 'unknown') AS category,
       count(*) AS items, count(DISTINCT o.order_id) AS orders, CAST(sum(coalesce(i.price, 0)) AS DECIMAL(38,2)) AS revenue
FROM order_state o JOIN items_d i ON i.order_id = o.order_id LEFT JOIN prod_cat pc ON pc.product_id = i.product_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY CUBE (1, 2, 3)
