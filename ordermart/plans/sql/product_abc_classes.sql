-- include: _clean_orders
, revenues AS (
    SELECT i.product_id, CAST(sum(coalesce(i.price, 0)) AS DECIMAL(38,2)) AS revenue
    FROM items_d i WHERE i.order_id IN (SELECT order_id FROM current_orders WHERE order_id IS NOT NULL)
    GROUP BY 1
),
ranked AS (
    SELECT *, row_number() OVER up AS revenue_rank,
           sum(greatest(revenue, 0)) OVER up AS held, sum(greatest(revenue, 0)) OVER () AS total
    FROM revenues WINDOW up AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, revenue, revenue_rank,
       CASE WHEN total > 0 THEN CAST(held AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN (held - revenue) * 100 < total * 80 THEN 'A'
            WHEN (held - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
