-- include: _clean_orders
, b AS (
    SELECT DISTINCT i.order_id, coalesce(pc.category, 'unknown') AS c
    FROM order_items i LEFT JOIN prod_cat pc ON pc.product_id = i.product_id
)
SELECT x.c AS category_a, y.c AS category_b, CAST(count(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c
GROUP BY 1, 2
