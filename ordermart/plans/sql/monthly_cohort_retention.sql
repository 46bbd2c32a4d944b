-- include: _clean_orders
, act AS (
    SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
    FROM person_orders WHERE order_purchase_timestamp IS NOT NULL
),
coh AS (SELECT customer_unique_id, min(m) AS cm FROM act GROUP BY 1),
r AS (
    SELECT c.cm, (year(a.m) * 12 + month(a.m)) - (year(c.cm) * 12 + month(c.cm)) AS ms
    FROM act a JOIN coh c ON c.customer_unique_id = a.customer_unique_id
),
active AS (SELECT cm, ms, count(*) AS n FROM r GROUP BY 1, 2),
sizes AS (SELECT cm, count(*) AS s FROM coh GROUP BY 1)
SELECT a.cm AS cohort_month, CAST(a.ms AS INTEGER) AS months_since, CAST(s.s AS BIGINT) AS cohort_size,
       CAST(a.n AS BIGINT) AS active, ((2 * a.n * 10000 + s.s) // (2 * s.s)) / 10000.0 AS retention
FROM active a JOIN sizes s ON s.cm = a.cm
