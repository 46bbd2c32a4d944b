-- include: _star_model
SELECT product_category, CAST(round(sum(price), 0) AS DOUBLE) AS total_revenue
FROM fact_point
WHERE matched_product IS NOT NULL
GROUP BY product_category
ORDER BY total_revenue DESC, product_category
LIMIT 5
