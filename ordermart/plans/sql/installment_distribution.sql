-- include: _clean_orders
, p AS (
    SELECT coalesce(replace(lower(trim(payment_type)), ' ', '_'), 'unknown') AS payment_type,
           payment_installments AS installments
    FROM pay_d
),
c AS (SELECT payment_type, installments, count(*) AS n FROM p GROUP BY 1, 2),
t AS (SELECT payment_type, sum(n) AS tot FROM c GROUP BY 1)
SELECT c.payment_type, CAST(c.installments AS INTEGER) AS installments, CAST(c.n AS BIGINT) AS payments,
       ((2 * c.n * 10000 + t.tot) // (2 * t.tot)) / 10000.0 AS share
FROM c JOIN t ON t.payment_type = c.payment_type
