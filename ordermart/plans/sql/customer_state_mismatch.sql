-- include: _clean_orders
, c AS (SELECT DISTINCT * FROM staged_customers)
SELECT upper(trim(c.customer_state)) AS customer_state, upper(trim(g.state)) AS location_state,
       CAST(count(*) AS BIGINT) AS customers
FROM c JOIN geo_one g ON g.zip = c.zip
WHERE c.customer_state IS NOT NULL AND g.state <> 'UNKNOWN'
  AND upper(trim(c.customer_state)) <> upper(trim(g.state))
GROUP BY 1, 2
