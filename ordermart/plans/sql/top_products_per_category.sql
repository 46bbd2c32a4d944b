-- include: _clean_orders
, pp AS (
    SELECT coalesce(pc.category, 'unknown') AS category, i.product_id, sum(coalesce(i.price, 0)) AS revenue, count(*) AS items
    FROM items_d i LEFT JOIN prod_cat pc ON pc.product_id = i.product_id GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rk FROM pp)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(items AS BIGINT) AS items
FROM r WHERE rk <= 3
