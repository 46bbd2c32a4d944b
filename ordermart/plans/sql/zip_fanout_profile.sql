-- include: _star_model
, pts AS (SELECT zip, count(*) AS points, count(DISTINCT state) AS states, count(DISTINCT city) AS cities
          FROM d_geo GROUP BY zip),
c AS (SELECT zip, count(*) AS n FROM d_customers GROUP BY zip),
s AS (SELECT zip, count(*) AS n FROM d_sellers GROUP BY zip)
SELECT pts.zip AS zip_code_prefix, CAST(points AS BIGINT) AS points, CAST(states AS BIGINT) AS states,
       CAST(cities AS BIGINT) AS cities, CAST(coalesce(c.n, 0) AS BIGINT) AS customer_rows,
       CAST(coalesce(s.n, 0) AS BIGINT) AS seller_rows,
       CAST((coalesce(c.n, 0) + coalesce(s.n, 0)) * (points - 1) AS BIGINT) AS extra_rows
FROM pts LEFT JOIN c ON c.zip = pts.zip LEFT JOIN s ON s.zip = pts.zip
