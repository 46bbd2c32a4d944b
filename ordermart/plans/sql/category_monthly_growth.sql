-- include: _clean_orders
, m AS (
    SELECT coalesce(pc.category, 'unknown') AS category,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
           sum(coalesce(i.price, 0)) AS revenue
    FROM current_orders o
    JOIN items_d i ON i.order_id = o.order_id
    LEFT JOIN prod_cat pc ON pc.product_id = i.product_id
    WHERE o.order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2
),
g AS (
    SELECT m.category, m.month, m.revenue, p.revenue AS previous_revenue,
           CAST((m.revenue - p.revenue) * 10000 AS HUGEINT) AS n,
           CAST(p.revenue * 100 AS HUGEINT) AS d
    FROM m LEFT JOIN m p ON p.category = m.category AND p.month + INTERVAL 1 MONTH = m.month
)
SELECT category, month, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(previous_revenue AS DECIMAL(38,2)) AS previous_revenue,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))) / 100.0 END AS growth_pct
FROM g
