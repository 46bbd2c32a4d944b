-- include: _reviews
, sold AS (SELECT DISTINCT seller_id, order_id, order_status FROM items_d JOIN current_orders USING (order_id))
SELECT s.seller_id, count(*) AS orders,
       (SELECT coalesce(sum(price), 0) FROM items_d JOIN current_orders USING (order_id) WHERE seller_id = s.seller_id) AS revenue,
       avg(CASE WHEN order_status = 'canceled' THEN 1.0 ELSE 0.0 END) AS canceled_share,
       avg(CASE WHEN t.days_late > 0 THEN 1.0 WHEN t.days_late <= 0 THEN 0.0 END) AS late_share,
       (SELECT count(*) FROM reviews_d JOIN sold x USING (order_id) WHERE x.seller_id = s.seller_id) AS reviews,
       (SELECT avg(review_score) FROM reviews_d JOIN sold x USING (order_id) WHERE x.seller_id = s.seller_id) AS avg_review_score
FROM sold s LEFT JOIN timely t USING (order_id)
GROUP BY s.seller_id
