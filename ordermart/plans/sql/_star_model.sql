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
d_customers AS (
    SELECT DISTINCT customer_id, customer_unique_id, coalesce(zip, '00000') AS zip FROM staged_customers
),
d_geo AS (
    SELECT DISTINCT zip, coalesce(lat, 0.0) AS latitude, coalesce(lng, 0.0) AS longitude,
           coalesce(city, 'UNKNOWN') AS city, coalesce(state, 'UNKNOWN') AS state
    FROM staged_geo
),
d_geo_one AS (
    SELECT zip, latitude, longitude, city, state FROM (
        SELECT *, row_number() OVER (
            PARTITION BY zip
            ORDER BY state = 'UNKNOWN', city = 'UNKNOWN', state, city, latitude, longitude) AS rn
        FROM d_geo) WHERE rn = 1
),
d_products AS (
    SELECT DISTINCT product_id, coalesce(product_category_name, 'UNKNOWN') AS product_category,
           coalesce(product_weight_g, 0) AS w, coalesce(product_length_cm, 0) AS l,
           coalesce(product_height_cm, 0) AS h, coalesce(product_width_cm, 0) AS wd
    FROM products
),
d_sellers AS (SELECT DISTINCT seller_id, coalesce(zip, '00000') AS zip FROM staged_sellers),
d_orders AS (SELECT DISTINCT order_id, coalesce(order_status, 'UNKNOWN') AS order_status FROM customer_orders),
d_dates AS (SELECT DISTINCT order_purchase_timestamp AS full_date FROM customer_orders),
fact_base AS (
    SELECT o.order_id,
           coalesce(o.order_status, 'UNKNOWN') AS order_status,
           o.order_purchase_timestamp AS purchased,
           coalesce(o.order_delivered_customer_date, o.order_estimated_delivery_date) AS delivered,
           i.shipping_limit_date,
           coalesce(i.price, 0) AS price,
           coalesce(i.freight_value, 0) AS freight_value,
           dc.customer_id AS matched_customer, dc.zip AS customer_zip,
           dp.product_id AS matched_product, dp.product_category,
           ds.seller_id AS matched_seller, ds.zip AS seller_zip,
           dd.full_date AS matched_date
    FROM customer_orders o
    LEFT JOIN order_items i ON i.order_id = o.order_id
    LEFT JOIN d_orders dor ON dor.order_id = o.order_id
    LEFT JOIN d_customers dc ON dc.customer_id = o.customer_id
    LEFT JOIN d_products dp ON dp.product_id = i.product_id
    LEFT JOIN d_sellers ds ON ds.seller_id = i.seller_id
    LEFT JOIN d_dates dd ON dd.full_date = o.order_purchase_timestamp
),
fact_point AS (
    SELECT f.*, g.zip AS geo_zip FROM fact_base f LEFT JOIN d_geo g ON g.zip = f.customer_zip
),
fact_zip AS (
    SELECT f.*, g.zip AS geo_zip FROM fact_base f LEFT JOIN d_geo_one g ON g.zip = f.customer_zip
)
