-- with: _ledger
SELECT product, balance_date, own_balance, third_balance, event_balance FROM hist
