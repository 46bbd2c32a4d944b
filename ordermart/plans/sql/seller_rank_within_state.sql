-- include: _clean_orders
, k AS (SELECT * FROM items_d WHERE order_id IN (SELECT order_id FROM customer_orders)),
rev AS (SELECT seller_id, sum(coalesce(price, 0)) AS r FROM k GROUP BY 1),
j AS (SELECT rev.seller_id, coalesce(ss.state, 'UNKNOWN') AS state, rev.r FROM rev LEFT JOIN seller_state ss ON ss.seller_id = rev.seller_id)
SELECT seller_id, state, CAST(r AS DECIMAL(38,2)) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY state ORDER BY r DESC) AS INTEGER) AS rank_in_state
FROM j
