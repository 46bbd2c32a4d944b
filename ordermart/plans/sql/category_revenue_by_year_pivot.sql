-- include: _clean_orders
SELECT coalesce(pc.category, 'unknown') AS category,
       CAST(coalesce(sum(CASE WHEN year(o.order_purchase_timestamp) = 2019 THEN coalesce(i.price, 0) END), 0) AS DECIMAL(38,2)) AS rev_2019,
       CAST(coalesce(sum(CASE WHEN year(o.order_purchase_timestamp) = 2020 THEN coalesce(i.price, 0) END), 0) AS DECIMAL(38,2)) AS rev_2020,
       CAST(coalesce(sum(CASE WHEN year(o.order_purchase_timestamp) = 2021 THEN coalesce(i.price, 0) END), 0) AS DECIMAL(38,2)) AS rev_2021,
       CAST(coalesce(sum(CASE WHEN year(o.order_purchase_timestamp) NOT IN (2019, 2020, 2021) THEN coalesce(i.price, 0) END), 0) AS DECIMAL(38,2)) AS rev_other
FROM current_orders o JOIN items_d i ON i.order_id = o.order_id
LEFT JOIN prod_cat pc ON pc.product_id = i.product_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
