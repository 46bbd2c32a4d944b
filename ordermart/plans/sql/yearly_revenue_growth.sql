-- include: _star_model
, per_year AS (
    SELECT CAST(year(purchased) AS INTEGER) AS year, round(sum(price), 0) AS total
    FROM fact_point WHERE matched_date IS NOT NULL GROUP BY 1
), with_prev AS (
    SELECT year, total, lag(total) OVER (ORDER BY year) AS prev FROM per_year
)
SELECT year, CAST(total AS DOUBLE) AS total_revenue, CAST(prev AS DOUBLE) AS previous_year_revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE sign((total - prev) * prev) *
                 ((2 * abs(CAST((total - prev) * 100 AS HUGEINT)) * 100 + abs(CAST(prev AS HUGEINT)))
                  // (2 * abs(CAST(prev AS HUGEINT)))) / 100.0 END AS growth_rate
FROM with_prev
ORDER BY year
