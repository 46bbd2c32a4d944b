-- include: _clean_orders
, c AS (SELECT coalesce(order_status, 'unknown') AS order_status, count(*) AS n FROM current_orders GROUP BY 1),
t AS (SELECT sum(n) AS tot FROM c)
SELECT c.order_status, CAST(c.n AS BIGINT) AS orders, ((2 * c.n * 10000 + t.tot) // (2 * t.tot)) / 10000.0 AS share
FROM c, t
