-- with: _ledger
SELECT isbn, last_day(d) AS month_end, sum(cogs) AS cogs, arg_max(stock_value, d) AS stock_value,
       avg(stock_value) AS mean_stock_value, arg_max(unit_cost, d) AS unit_cost
FROM cal_ledger GROUP BY isbn, last_day(d)
