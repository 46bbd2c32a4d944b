-- include: _reviews
SELECT greatest(days_late, 0) AS days_late, count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM reviews_d JOIN timely USING (order_id)
GROUP BY 1 ORDER BY 1
