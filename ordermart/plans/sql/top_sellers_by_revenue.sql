-- include: _star_model
SELECT f.matched_seller AS seller_id, g.city, g.state,
       CAST(round(sum(f.price), 0) AS DOUBLE) AS total_revenue
FROM fact_point f
JOIN d_geo g ON g.zip = f.seller_zip
WHERE f.matched_seller IS NOT NULL
GROUP BY f.matched_seller, g.city, g.state
ORDER BY total_revenue DESC, seller_id, city, state
LIMIT 10
