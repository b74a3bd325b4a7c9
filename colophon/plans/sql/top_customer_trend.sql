-- with: _pooled
, listed AS (SELECT customer_group FROM tops UNION SELECT customer_group FROM per_year),
x AS (SELECT * FROM s WHERE customer_group IN (SELECT customer_group FROM listed))
SELECT customer_group, CAST(year AS INTEGER) AS year, CAST(sum(net) AS DECIMAL(18,2)) AS net FROM x GROUP BY 1, 2
UNION ALL SELECT customer_group, NULL, CAST(sum(net) AS DECIMAL(18,2)) FROM x GROUP BY 1
UNION ALL SELECT 'Total', CAST(year AS INTEGER), CAST(sum(net) AS DECIMAL(18,2)) FROM x GROUP BY year
UNION ALL SELECT 'Total', NULL, CAST(sum(net) AS DECIMAL(18,2)) FROM x
