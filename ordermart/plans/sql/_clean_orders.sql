WITH
staged_customers AS (
    SELECT customer_id, customer_unique_id,
           CASE WHEN regexp_full_match(customer_zip_code_prefix, '[0-9]{1,4}')
                THEN lpad(customer_zip_code_prefix, 5, '0') ELSE customer_zip_code_prefix END AS zip,
           customer_city, customer_state
    FROM customers
),
staged_geo AS (
    SELECT CASE WHEN regexp_full_match(geolocation_zip_code_prefix, '[0-9]{1,4}')
                THEN lpad(geolocation_zip_code_prefix, 5, '0') ELSE geolocation_zip_code_prefix END AS zip,
           geolocation_lat AS lat, geolocation_lng AS lng, geolocation_city AS city, geolocation_state AS state
    FROM geolocation
),
staged_sellers AS (
    SELECT seller_id,
           CASE WHEN regexp_full_match(seller_zip_code_prefix, '[0-9]{1,4}')
                THEN lpad(seller_zip_code_prefix, 5, '0') ELSE seller_zip_code_prefix END AS zip
    FROM sellers
),
geo_one AS (
    SELECT zip, latitude, longitude, city, state FROM (
        SELECT *, row_number() OVER (
            PARTITION BY zip
            ORDER BY state = 'UNKNOWN', city = 'UNKNOWN', state, city, latitude, longitude) AS rn
        FROM (SELECT DISTINCT zip, coalesce(lat, 0.0) AS latitude, coalesce(lng, 0.0) AS longitude,
                     coalesce(city, 'UNKNOWN') AS city, coalesce(state, 'UNKNOWN') AS state
              FROM staged_geo)) WHERE rn = 1
),
cust_zip AS (SELECT customer_id, min(zip) AS zip FROM staged_customers WHERE zip IS NOT NULL GROUP BY 1),
seller_zip AS (SELECT seller_id, min(zip) AS zip FROM staged_sellers WHERE zip IS NOT NULL GROUP BY 1),
cust_state AS (SELECT c.customer_id, c.zip, g.state FROM cust_zip c LEFT JOIN geo_one g ON g.zip = c.zip),
seller_state AS (SELECT s.seller_id, s.zip, g.state FROM seller_zip s LEFT JOIN geo_one g ON g.zip = s.zip),
norm_orders AS (
    SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
           order_purchase_timestamp, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM customer_orders
),
ranked_orders AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY CASE order_status WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
                     WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6
                     WHEN 'canceled' THEN 7 WHEN 'unavailable' THEN 7 ELSE 0 END DESC,
                 (order_purchase_timestamp IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
                   + (order_delivered_customer_date IS NOT NULL)::INT
                   + (order_estimated_delivery_date IS NOT NULL)::INT DESC,
                 order_delivered_customer_date DESC NULLS LAST,
                 order_delivered_carrier_date DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST,
                 order_purchase_timestamp DESC NULLS LAST,
                 customer_id DESC NULLS LAST,
                 order_status DESC NULLS LAST) AS rn
    FROM norm_orders
),
current_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM ranked_orders WHERE rn = 1
),
items_d AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id) AS rn FROM order_items) WHERE rn = 1
),
pay_d AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential) AS rn FROM payments) WHERE rn = 1
),
prod_cat AS (
    SELECT product_id, min(coalesce(replace(lower(trim(product_category_name)), ' ', '_'), 'unknown')) AS category
    FROM products GROUP BY 1
),
order_state AS (
    SELECT o.*, coalesce(cs.state, 'UNKNOWN') AS state
    FROM current_orders o LEFT JOIN cust_state cs ON cs.customer_id = o.customer_id
),
people AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
person_orders AS (
    SELECT DISTINCT p.customer_unique_id, o.order_id, o.order_purchase_timestamp
    FROM current_orders o JOIN people p ON p.customer_id = o.customer_id
)
