-- include: _clean_orders
, r AS (
    SELECT i.order_id, i.order_item_id, i.product_id, coalesce(pc.category, 'unknown') AS category, i.price
    FROM items_d i LEFT JOIN prod_cat pc ON pc.product_id = i.product_id WHERE i.price IS NOT NULL
),
ranked AS (
    SELECT category, price, row_number() OVER (PARTITION BY category ORDER BY price) AS rn,
           count(*) OVER (PARTITION BY category) AS n
    FROM r
),
med AS (
    SELECT category, CAST(sum(price) / count(*) AS DECIMAL(38,4)) AS m
    FROM ranked WHERE rn = (n + 1) // 2 OR rn = n // 2 + 1 GROUP BY 1
)
SELECT r.order_id, r.order_item_id, r.product_id, r.category, r.price, med.m AS category_median
FROM r JOIN med ON med.category = r.category
WHERE r.price > 3 * med.m
