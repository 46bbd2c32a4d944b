-- include: _clean_orders
, o AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS a,
           CASE WHEN order_delivered_customer_date IS NOT NULL
                THEN greatest(CAST(order_delivered_customer_date AS DATE), CAST(order_purchase_timestamp AS DATE)) END AS b
    FROM current_orders
    WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)
),
days AS (SELECT CAST(unnest(generate_series(min(a), greatest(max(a), max(b)), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, (SELECT count(*) FROM o WHERE a = day) AS placed, (SELECT count(*) FROM o WHERE b = day) AS delivered,
       (SELECT count(*) FROM o WHERE a <= day AND (b IS NULL OR b > day)) AS open_orders
FROM days
