-- with: _pooled
SELECT CAST(year AS INTEGER) AS year, rank, customer_group, CAST(net AS DECIMAL(18,2)) AS net FROM tops
UNION ALL SELECT CAST(year AS INTEGER), rank, customer_group, CAST(net AS DECIMAL(18,2)) FROM per_year
