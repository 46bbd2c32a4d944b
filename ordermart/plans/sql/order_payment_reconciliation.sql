-- include: _clean_orders
, it AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS t FROM items_d GROUP BY 1),
pt AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS t FROM pay_d GROUP BY 1),
ids AS (SELECT DISTINCT order_id FROM customer_orders)
SELECT ids.order_id,
       CAST(coalesce(it.t, 0) AS DECIMAL(38,2)) AS items_total,
       CAST(coalesce(pt.t, 0) AS DECIMAL(38,2)) AS paid_total,
       CAST(coalesce(pt.t, 0) - coalesce(it.t, 0) AS DECIMAL(38,2)) AS difference
FROM ids LEFT JOIN it ON it.order_id = ids.order_id LEFT JOIN pt ON pt.order_id = ids.order_id
WHERE (it.t IS NOT NULL OR pt.t IS NOT NULL) AND coalesce(it.t, 0) <> coalesce(pt.t, 0)
