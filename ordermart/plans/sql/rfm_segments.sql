-- include: _lifetime_value
, ref_day AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) + 1 AS d FROM current_orders),
p AS (
    SELECT clv.customer_unique_id, date_diff('day', CAST(clv.last_purchase AS DATE), ref_day.d) AS recency_days,
           clv.orders, clv.revenue
    FROM clv, ref_day WHERE clv.last_purchase IS NOT NULL
),
n AS (SELECT count(*) AS n FROM p),
r AS (
    SELECT p.*, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY orders) AS fr,
           rank() OVER (ORDER BY revenue) AS mr
    FROM p
),
s AS (
    SELECT r.customer_unique_id, CAST(r.recency_days AS INTEGER) AS recency_days, r.orders, r.revenue,
           CAST(1 + (5 * (r.rr - 1)) // n.n AS INTEGER) AS r_score,
           CAST(1 + (5 * (r.fr - 1)) // n.n AS INTEGER) AS f_score,
           CAST(1 + (5 * (r.mr - 1)) // n.n AS INTEGER) AS m_score
    FROM r, n
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s
