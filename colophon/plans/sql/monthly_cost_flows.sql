-- with: _ledger
, m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(sum(production_cost) AS DECIMAL(18,2)) AS production_cost,
               sum(cogs) AS cogs, sum(shrinkage * unit_cost) AS shrinkage_value FROM cal_ledger WHERE d >= DATE '2021-01-01' GROUP BY 1)
SELECT *, sum(shrinkage_value) OVER (ORDER BY month) AS cumulative_shrinkage_value FROM m
