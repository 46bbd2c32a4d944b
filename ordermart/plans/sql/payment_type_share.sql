-- include: _payments_fact
, mix AS (
    SELECT payment_type, CAST(count(order_id) AS BIGINT) AS n FROM fact_pay GROUP BY payment_type
), total AS (SELECT sum(n) AS t FROM mix)
SELECT payment_type, n AS total_transactions,
       sign(n) * ((2 * n * 100 * 10 + t) // (2 * t)) / 10.0 AS share_pct
FROM mix, total
ORDER BY total_transactions DESC, payment_type
