-- include: _clean_orders
SELECT CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS orders
FROM current_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
