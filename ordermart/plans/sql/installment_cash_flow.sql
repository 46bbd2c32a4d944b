-- include: _clean_orders
, paid AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
           coalesce(replace(lower(trim(payment_type)), ' ', '_'), 'unknown') AS payment_type,
           greatest(coalesce(payment_installments, 1), 1) AS n, CAST(payment_value * 100 AS BIGINT) AS cents
    FROM pay_d JOIN current_orders USING (order_id)
    WHERE payment_value IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
due AS (SELECT *, unnest(range(n)) AS k FROM paid)
SELECT CAST(month + to_months(CAST(k AS INT)) AS DATE) AS due_month, payment_type, count(*) AS installments,
       sum(CASE WHEN k = 0 THEN cents - (n - 1) * (cents // n) ELSE cents // n END) / 100.0 AS amount
FROM due GROUP BY 1, 2
