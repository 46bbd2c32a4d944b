-- include: _star_model
, p AS (SELECT product_category, sum(price) AS r FROM fact_point WHERE matched_product IS NOT NULL GROUP BY 1),
z AS (SELECT product_category, sum(price) AS r FROM fact_zip WHERE matched_product IS NOT NULL GROUP BY 1)
SELECT coalesce(p.product_category, z.product_category) AS product_category,
       CAST(coalesce(p.r, 0) AS DECIMAL(38,2)) AS point_revenue,
       CAST(coalesce(z.r, 0) AS DECIMAL(38,2)) AS zip_revenue,
       CAST(coalesce(p.r, 0) - coalesce(z.r, 0) AS DECIMAL(38,2)) AS inflation
FROM p FULL JOIN z ON p.product_category = z.product_category
