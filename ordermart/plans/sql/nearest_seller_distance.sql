-- include: _clean_orders
, cent AS (
    SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM (
        SELECT DISTINCT zip, lat, lng FROM staged_geo
        WHERE lat IS NOT NULL AND lng IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180)
    GROUP BY 1
),
c AS (SELECT cs.customer_id, cs.state, ce.lat, ce.lng FROM cust_state cs JOIN cent ce ON ce.zip = cs.zip),
s AS (SELECT sz.seller_id, ce.lat, ce.lng FROM seller_zip sz JOIN cent ce ON ce.zip = sz.zip),
-- Every item with every seller of its product.
pairs AS (
    SELECT i.order_id, i.order_item_id, c.state, s.seller_id = i.seller_id AS own,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(c.lng)) / 2), 2)
           ))) AS km
    FROM items_d i JOIN current_orders o ON o.order_id = i.order_id
    JOIN c ON c.customer_id = o.customer_id
    JOIN (SELECT DISTINCT product_id, seller_id FROM order_items) p ON p.product_id = i.product_id
    JOIN s ON s.seller_id = p.seller_id
),
per_item AS (
    SELECT state, max(km) FILTER (WHERE own) AS actual, min(km) AS nearest
    FROM pairs GROUP BY order_id, order_item_id, state
)
SELECT state AS customer_state, CAST(count(*) AS BIGINT) AS items, avg(actual) AS avg_distance_km, avg(nearest) AS avg_nearest_km
FROM per_item WHERE actual IS NOT NULL GROUP BY 1
