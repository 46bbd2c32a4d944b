-- include: _product_history
, items_d AS (
    SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id FROM order_items
),
pt AS (SELECT order_id, min(order_purchase_timestamp) AS purchase_time FROM customer_orders GROUP BY 1)
SELECT i.order_id, i.order_item_id, i.product_id, pt.purchase_time, h.product_category, h.product_weight_g
FROM items_d i
LEFT JOIN pt ON pt.order_id = i.order_id
LEFT JOIN history h ON h.product_id = i.product_id AND h.valid_from <= pt.purchase_time
     AND (h.valid_to IS NULL OR pt.purchase_time < h.valid_to)
