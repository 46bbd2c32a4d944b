-- include: _star_model
, per_state AS (
    SELECT g.state,
           sum(date_diff('day', CAST(f.purchased AS DATE), CAST(f.delivered AS DATE))) AS s,
           count(date_diff('day', CAST(f.purchased AS DATE), CAST(f.delivered AS DATE))) AS c
    FROM fact_point f
    JOIN d_geo g ON g.zip = f.customer_zip
    WHERE f.delivered IS NOT NULL AND f.matched_customer IS NOT NULL
    GROUP BY g.state
)
SELECT state,
       CASE WHEN c = 0 THEN NULL
            ELSE sign(s) * ((2 * abs(s) * 100 + c) // (2 * c)) / 100.0 END AS avg_delivery_time
FROM per_state
ORDER BY avg_delivery_time DESC NULLS LAST, state
