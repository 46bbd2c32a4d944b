-- include: _clean_orders
, m AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, sum(coalesce(i.price, 0)) AS revenue
    FROM current_orders o JOIN items_d i ON i.order_id = o.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT month, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(month) ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS year_to_date
FROM m ORDER BY month
