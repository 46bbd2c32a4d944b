-- include: _clean_orders
SELECT 'staging_orders' AS source_table, 'missing_purchase_time' AS rule,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS failed_rows FROM customer_orders
UNION ALL
SELECT 'staging_orders', 'delivered_before_purchase',
       CAST(count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS BIGINT) FROM customer_orders
UNION ALL
SELECT 'staging_order_items', 'bad_price', CAST(count(*) FILTER (WHERE price IS NULL OR price < 0) AS BIGINT) FROM order_items
UNION ALL
SELECT 'staging_payments', 'bad_payment_value',
       CAST(count(*) FILTER (WHERE payment_value IS NULL OR payment_value < 0) AS BIGINT) FROM payments
UNION ALL
SELECT 'staging_geolocations', 'bad_coordinates',
       CAST(count(*) FILTER (WHERE lat IS NULL OR lng IS NULL OR abs(lat) > 90 OR abs(lng) > 180) AS BIGINT) FROM staged_geo
UNION ALL
SELECT 'staging_customers', 'bad_customer_zip',
       CAST(count(*) FILTER (WHERE zip IS NULL OR NOT regexp_full_match(zip, '[0-9]{5}')) AS BIGINT) FROM staged_customers
UNION ALL
SELECT 'staging_sellers', 'bad_seller_zip',
       CAST(count(*) FILTER (WHERE zip IS NULL OR NOT regexp_full_match(zip, '[0-9]{5}')) AS BIGINT) FROM staged_sellers
