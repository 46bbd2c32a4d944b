-- include: _clean_orders
, p AS (
    SELECT order_id, coalesce(replace(lower(trim(payment_type)), ' ', '_'), 'unknown') AS payment_type,
           coalesce(payment_value, 0) AS v
    FROM pay_d
),
t AS (SELECT order_id, payment_type, count(*) AS n, sum(v) AS value FROM p GROUP BY 1, 2),
o AS (SELECT order_id, sum(value) AS total FROM t GROUP BY 1 HAVING count(*) > 1),
r AS (
    SELECT t.order_id, t.payment_type, t.n, t.value,
           CAST(t.value * 100 AS HUGEINT) AS a, CAST(o.total * 100 AS HUGEINT) AS b
    FROM t JOIN o ON o.order_id = t.order_id
)
SELECT order_id, payment_type, CAST(n AS BIGINT) AS payments, CAST(value AS DECIMAL(38,2)) AS value,
       CASE WHEN b <> 0 THEN sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) / 10000.0 END AS share
FROM r
