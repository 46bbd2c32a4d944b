SELECT 'items_to_orders' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orphan_ids
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'items_to_products', CAST(count(*) AS BIGINT), CAST(count(DISTINCT product_id) AS BIGINT)
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'items_to_sellers', CAST(count(*) AS BIGINT), CAST(count(DISTINCT seller_id) AS BIGINT)
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
UNION ALL
SELECT 'payments_to_orders', CAST(count(*) AS BIGINT), CAST(count(DISTINCT order_id) AS BIGINT)
FROM payments p WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = p.order_id)
UNION ALL
SELECT 'orders_to_customers', CAST(count(*) AS BIGINT), CAST(count(DISTINCT customer_id) AS BIGINT)
FROM customer_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
