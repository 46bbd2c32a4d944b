-- include: _clean_orders
, pairs AS (
    SELECT DISTINCT p.customer_unique_id, o.order_id
    FROM (SELECT DISTINCT order_id, customer_id FROM customer_orders) o
    JOIN people p ON p.customer_id = o.customer_id
),
per AS (SELECT customer_unique_id, count(*) AS n FROM pairs GROUP BY 1),
agg AS (SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers FROM per)
SELECT CAST(buyers AS BIGINT) AS buyers, CAST(repeat_buyers AS BIGINT) AS repeat_buyers,
       ((2 * repeat_buyers * 10000 + buyers) // (2 * buyers)) / 10000.0 AS repeat_rate
FROM agg
