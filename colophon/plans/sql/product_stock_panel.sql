-- with: _ledger
, p AS (SELECT isbn, CAST(date_trunc('month', d) AS DATE) AS period, coalesce(arg_min(prev_total, d), 0) AS opening,
               sum(produced) AS produced, sum(units) AS units, sum(shrinkage) AS shrinkage, arg_max(total, d) AS closing,
               sum(cogs) AS cogs, avg(stock_value) AS mean_value, sum(shrinkage * unit_cost) AS shrinkage_value
        FROM cal_ledger GROUP BY 1, 2),
q AS (SELECT *, min(CASE WHEN closing <> 0 THEN period END) OVER (PARTITION BY isbn) AS first_stocked FROM p)
SELECT isbn, period, CAST(opening AS BIGINT) AS opening, CAST(produced AS BIGINT) AS produced, CAST(units AS BIGINT) AS units,
       CAST(shrinkage AS BIGINT) AS shrinkage, CAST(closing AS BIGINT) AS closing, cogs, mean_value, shrinkage_value
FROM q WHERE period >= first_stocked
