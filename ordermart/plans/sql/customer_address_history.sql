-- include: _clean_orders
, homes AS (
    SELECT customer_unique_id, customer_id, min(zip) AS zip FROM staged_customers WHERE zip IS NOT NULL GROUP BY ALL
),
observed AS (
    SELECT customer_unique_id, order_purchase_timestamp AS seen_at, min(zip) AS zip
    FROM current_orders JOIN homes USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
),
opened AS (
    SELECT * FROM observed
    QUALIFY zip IS DISTINCT FROM lag(zip) OVER (PARTITION BY customer_unique_id ORDER BY seen_at)
)
SELECT customer_unique_id, zip AS zip_code_prefix, seen_at AS valid_from,
       lead(seen_at) OVER (PARTITION BY customer_unique_id ORDER BY seen_at) AS valid_to,
       lead(seen_at) OVER (PARTITION BY customer_unique_id ORDER BY seen_at) IS NULL AS is_current
FROM opened
