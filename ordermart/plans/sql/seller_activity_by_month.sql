-- include: _clean_orders
, a AS (
    SELECT DISTINCT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
    FROM current_orders o JOIN items_d i ON i.order_id = o.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL
),
f AS (SELECT seller_id, min(month) AS first_month FROM a GROUP BY 1),
c AS (
    SELECT a.month, count(*) AS active_sellers, count(*) FILTER (WHERE a.month = f.first_month) AS new_sellers
    FROM a JOIN f ON f.seller_id = a.seller_id GROUP BY 1
),
l AS (
    SELECT CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS lapsed_sellers
    FROM a p
    WHERE NOT EXISTS (SELECT 1 FROM a n WHERE n.seller_id = p.seller_id AND n.month = CAST(p.month + INTERVAL 1 MONTH AS DATE))
    GROUP BY 1
)
SELECT c.month, CAST(c.active_sellers AS BIGINT) AS active_sellers, CAST(c.new_sellers AS BIGINT) AS new_sellers,
       CAST(coalesce(l.lapsed_sellers, 0) AS BIGINT) AS lapsed_sellers
FROM c LEFT JOIN l ON l.month = c.month
