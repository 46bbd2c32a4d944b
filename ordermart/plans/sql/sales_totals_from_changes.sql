-- include: _clean_orders
, seen AS (
    SELECT product_id, TIMESTAMP '2000-01-01 00:00:00' AS seen_at, product_category_name AS category,
           product_weight_g AS w, product_length_cm AS l, product_height_cm AS h, product_width_cm AS b FROM products
    UNION ALL
    SELECT product_id, coalesce(extracted_at, TIMESTAMP '2000-01-01 00:00:00'), product_category_name,
           product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM product_updates
),
latest AS (
    SELECT product_id, replace(lower(trim(coalesce(category, 'unknown'))), ' ', '_') AS category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seen_at DESC, coalesce(category, 'UNKNOWN'),
               coalesce(w, 0), coalesce(l, 0), coalesce(h, 0), coalesce(b, 0)) AS rn FROM seen) WHERE rn = 1
)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       coalesce(o.order_status, 'UNKNOWN') AS order_status, coalesce(c.category, 'unknown') AS category,
       count(*) AS items, CAST(sum(coalesce(i.price, 0)) AS DECIMAL(38,2)) AS revenue
FROM items_d i JOIN current_orders o ON o.order_id = i.order_id LEFT JOIN latest c ON c.product_id = i.product_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2, 3
