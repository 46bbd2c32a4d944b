-- include: _clean_orders
, b AS (
    SELECT DISTINCT i.order_id, coalesce(pc.category, 'unknown') AS c
    FROM order_items i LEFT JOIN prod_cat pc ON pc.product_id = i.product_id
),
both_ AS (
    SELECT x.c AS category_a, y.c AS category_b, count(*) AS n
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.c <> y.c
    GROUP BY 1, 2
),
per_a AS (SELECT c, count(*) AS na FROM b GROUP BY 1)
SELECT both_.category_a, both_.category_b, CAST(both_.n AS BIGINT) AS orders_with_both,
       CAST(per_a.na AS BIGINT) AS orders_with_a,
       ((2 * both_.n * 10000 + per_a.na) // (2 * per_a.na)) / 10000.0 AS attach_rate
FROM both_ JOIN per_a ON per_a.c = both_.category_a
