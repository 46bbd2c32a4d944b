-- include: _clean_orders
, po AS (
    SELECT customer_unique_id AS p, CAST(order_purchase_timestamp AS DATE) AS d
    FROM person_orders WHERE order_purchase_timestamp IS NOT NULL
),
seq AS (SELECT p, d - lag(d) OVER (PARTITION BY p ORDER BY d) AS gap FROM po),
gaps AS (SELECT p, gap FROM seq WHERE gap IS NOT NULL),
person_zip AS (SELECT customer_unique_id AS p, min(zip) AS zip FROM staged_customers WHERE zip IS NOT NULL GROUP BY 1),
person_state AS (SELECT z.p, g.state FROM person_zip z LEFT JOIN geo_one g ON g.zip = z.zip),
r AS (SELECT coalesce(s.state, 'UNKNOWN') AS state, gaps.p, gaps.gap FROM gaps LEFT JOIN person_state s ON s.p = gaps.p)
SELECT state, CAST(count(DISTINCT p) AS BIGINT) AS repeat_buyers, CAST(count(*) AS BIGINT) AS intervals,
       CAST(median(gap) AS DECIMAL(38, 4)) AS median_days,
       ((2 * sum(gap) * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS mean_days
FROM r GROUP BY 1
