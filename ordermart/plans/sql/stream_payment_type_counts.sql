WITH p AS (
    SELECT DISTINCT ON (order_id, payment_sequential) * FROM payments
)
SELECT coalesce(replace(lower(trim(payment_type)), ' ', '_'), 'unknown') AS payment_type,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(38,2)) AS total_value
FROM p GROUP BY 1
