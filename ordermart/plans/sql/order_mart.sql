-- include: _reviews
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, o.state,
       (SELECT count(*) FROM items_d i WHERE i.order_id = o.order_id) AS items,
       (SELECT count(DISTINCT seller_id) FROM items_d i WHERE i.order_id = o.order_id) AS sellers,
       (SELECT coalesce(sum(price), 0) FROM items_d i WHERE i.order_id = o.order_id) AS item_value,
       (SELECT coalesce(sum(freight_value), 0) FROM items_d i WHERE i.order_id = o.order_id) AS freight_value,
       (SELECT coalesce(list_sort(list(DISTINCT coalesce(c.category, 'unknown'))), [])
        FROM items_d i LEFT JOIN prod_cat c USING (product_id) WHERE i.order_id = o.order_id) AS categories,
       (SELECT coalesce(sum(payment_value), 0) FROM pay_d p WHERE p.order_id = o.order_id) AS paid_value,
       (SELECT coalesce(list_sort(list(DISTINCT coalesce(replace(lower(trim(payment_type)), ' ', '_'), 'unknown'))), [])
        FROM pay_d p WHERE p.order_id = o.order_id) AS payment_types,
       date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
       date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delay_days,
       (SELECT avg(review_score) FROM reviews_d r WHERE r.order_id = o.order_id) AS review_score
FROM order_state o
