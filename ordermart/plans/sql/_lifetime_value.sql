-- include: _clean_orders
, rev AS (SELECT order_id, sum(coalesce(price, 0)) AS r FROM items_d GROUP BY 1),
clv AS (
    SELECT po.customer_unique_id, CAST(count(*) AS BIGINT) AS orders,
           CAST(coalesce(sum(coalesce(rev.r, 0)), 0) AS DECIMAL(38,2)) AS revenue,
           min(po.order_purchase_timestamp) AS first_purchase,
           max(po.order_purchase_timestamp) AS last_purchase
    FROM person_orders po LEFT JOIN rev ON rev.order_id = po.order_id
    GROUP BY 1
)
