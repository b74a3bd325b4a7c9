-- with: _ledger
, p AS (SELECT isbn, CAST(date_trunc('month', d) AS DATE) AS month, sum(units) AS units, avg(CAST(total AS DOUBLE)) AS mean_stock
        FROM cal_ledger WHERE d >= DATE '2021-01-01' GROUP BY 1, 2),
a AS (SELECT * FROM p UNION ALL SELECT NULL, month, sum(units), sum(mean_stock) FROM p GROUP BY month)
SELECT isbn, month, CAST(units AS BIGINT) AS units, mean_stock, CASE WHEN mean_stock = 0 THEN NULL ELSE units / mean_stock END AS turnover FROM a
