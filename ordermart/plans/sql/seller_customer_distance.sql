-- include: _clean_orders
, cent AS (
    SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM (
        SELECT DISTINCT zip, lat, lng FROM staged_geo
        WHERE lat IS NOT NULL AND lng IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180)
    GROUP BY 1
),
c AS (SELECT cs.customer_id, cs.state, ce.lat, ce.lng FROM cust_state cs JOIN cent ce ON ce.zip = cs.zip),
s AS (SELECT ss.seller_id, ss.state, ce.lat, ce.lng FROM seller_state ss JOIN cent ce ON ce.zip = ss.zip)
SELECT c.state AS customer_state, s.state AS seller_state, CAST(count(*) AS BIGINT) AS items,
       avg(2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2)
           + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(c.lng)) / 2), 2)
       )))) AS avg_distance_km
FROM items_d i JOIN current_orders o ON o.order_id = i.order_id
JOIN c ON c.customer_id = o.customer_id
JOIN s ON s.seller_id = i.seller_id
GROUP BY 1, 2
