-- include: _clean_orders
, per AS (SELECT order_id, count(DISTINCT order_item_id) AS n FROM order_items GROUP BY 1),
ids AS (SELECT DISTINCT order_id FROM customer_orders)
SELECT CAST(coalesce(per.n, 0) AS BIGINT) AS items, CAST(count(*) AS BIGINT) AS orders
FROM ids LEFT JOIN per ON per.order_id = ids.order_id
GROUP BY 1
