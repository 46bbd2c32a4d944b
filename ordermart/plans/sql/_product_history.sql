WITH
obs_raw AS (
    SELECT product_id, TIMESTAMP '2000-01-01 00:00:00' AS obs_at,
           coalesce(product_category_name, 'UNKNOWN') AS product_category,
           coalesce(product_weight_g, 0) AS product_weight_g, coalesce(product_length_cm, 0) AS product_length_cm,
           coalesce(product_height_cm, 0) AS product_height_cm, coalesce(product_width_cm, 0) AS product_width_cm
    FROM products
    UNION ALL
    SELECT product_id, extracted_at,
           coalesce(product_category_name, 'UNKNOWN'),
           coalesce(product_weight_g, 0), coalesce(product_length_cm, 0),
           coalesce(product_height_cm, 0), coalesce(product_width_cm, 0)
    FROM product_updates
),
obs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id, obs_at
            ORDER BY product_category, product_weight_g, product_length_cm, product_height_cm, product_width_cm) AS rn
        FROM obs_raw) WHERE rn = 1
),
chg AS (
    SELECT *, lag(product_category) OVER w AS pc, lag(product_weight_g) OVER w AS pw,
           lag(product_length_cm) OVER w AS pl, lag(product_height_cm) OVER w AS ph,
           lag(product_width_cm) OVER w AS pwd, row_number() OVER w AS k
    FROM obs WINDOW w AS (PARTITION BY product_id ORDER BY obs_at)
),
history AS (
    SELECT product_id, product_category, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
           obs_at AS valid_from, lead(obs_at) OVER (PARTITION BY product_id ORDER BY obs_at) AS valid_to
    FROM chg
    WHERE k = 1 OR product_category <> pc OR product_weight_g <> pw OR product_length_cm <> pl
          OR product_height_cm <> ph OR product_width_cm <> pwd
)
