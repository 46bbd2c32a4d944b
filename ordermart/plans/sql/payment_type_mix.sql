-- include: _payments_fact
SELECT payment_type, CAST(count(order_id) AS BIGINT) AS total_transactions
FROM fact_pay
GROUP BY payment_type
ORDER BY total_transactions DESC, payment_type
