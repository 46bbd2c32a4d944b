-- include: _clean_orders
, r AS (
    SELECT coalesce(pc.category, 'unknown') AS category, i.price, i.freight_value
    FROM items_d i LEFT JOIN prod_cat pc ON pc.product_id = i.product_id
    WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
),
s AS (
    SELECT category, count(*) AS items, sum(price) AS p, sum(freight_value) AS f,
           CAST(sum(freight_value) * 100 AS HUGEINT) AS fn, CAST((sum(price) + sum(freight_value)) * 100 AS HUGEINT) AS dn
    FROM r GROUP BY 1
)
SELECT category, CAST(items AS BIGINT) AS items, CAST(p AS DECIMAL(38,2)) AS price_total,
       CAST(f AS DECIMAL(38,2)) AS freight_total,
       CASE WHEN dn = 0 THEN NULL
            ELSE sign(fn) * sign(dn) * ((2 * abs(fn) * 10000 + abs(dn)) // (2 * abs(dn))) / 10000.0 END AS freight_share
FROM s
