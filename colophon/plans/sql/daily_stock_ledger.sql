-- with: _ledger
SELECT isbn, d AS ledger_date, own_balance, third_balance, event_balance, produced, production_cost, unit_cost, units, cogs, stock_value
FROM cal_ledger
UNION ALL
SELECT isbn, d, NULL, NULL, NULL, 0, CAST(0 AS DECIMAL(18,2)), NULL, units, NULL, NULL FROM outside
