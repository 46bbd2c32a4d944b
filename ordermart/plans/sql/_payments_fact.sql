-- include: _star_model
, fact_pay AS (
    SELECT p.order_id, p.payment_sequential, coalesce(p.payment_type, 'UNKNOWN') AS payment_type,
           coalesce(p.payment_installments, 0) AS payment_installments,
           coalesce(p.payment_value, 0) AS payment_value
    FROM payments p
    JOIN customer_orders o ON o.order_id = p.order_id
    JOIN d_dates dd ON dd.full_date = o.order_purchase_timestamp
)
