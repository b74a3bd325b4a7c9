-- with: _ledger
, st AS (SELECT isbn, CAST(date_trunc('month', d) AS DATE) AS month,
                arg_max(total, d) AS closing_qty, arg_max(own_balance * unit_cost, d) AS own_value,
                arg_max((third_balance + event_balance) * unit_cost, d) AS third_value, arg_max(stock_value, d) AS stock_value,
                sum(produced) AS produced, CAST(sum(production_cost) AS DECIMAL(18,2)) AS production_cost, sum(cogs) AS cogs,
                sum(shrinkage) AS shrinkage, sum(shrinkage * unit_cost) AS shrinkage_value
         FROM cal_ledger GROUP BY 1, 2),
st2 AS (SELECT *, lag(closing_qty) OVER (PARTITION BY isbn ORDER BY month) AS opening_qty,
               lag(stock_value) OVER (PARTITION BY isbn ORDER BY month) AS opening_value FROM st),
sm AS (SELECT trim(isbn) AS isbn, CAST(date_trunc('month', issue_date) AS DATE) AS month, sum(gross) AS gross, sum(net) AS net,
              sum(units) AS units FROM inv WHERE trim(title) <> 'Freight' GROUP BY 1, 2),
m AS (SELECT st2.*, p.title, p.royalty_rate, CAST(coalesce(sm.gross, 0) AS DECIMAL(18,2)) AS gross,
             CAST(coalesce(sm.net, 0) AS DECIMAL(18,2)) AS net, coalesce(sm.units, 0) AS units
      FROM st2 JOIN products p ON trim(p.isbn) = st2.isbn
      LEFT JOIN sm ON sm.isbn = st2.isbn AND sm.month = st2.month
      WHERE st2.isbn > '9' AND st2.isbn < 'A'),
c AS (SELECT *, CASE WHEN gross = 0 THEN 0.0 ELSE 1 - CAST(net AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount,
             coalesce(CAST(royalty_rate AS DOUBLE), 0.08) * CAST(gross AS DOUBLE) AS royalties, 0.0228 * CAST(net AS DOUBLE) AS tax FROM m)
SELECT isbn, title, month, gross, discount, net, units, royalties, tax, cogs,
       CAST(net AS DOUBLE) - royalties - tax - cogs AS margin,
       CASE WHEN net = 0 THEN NULL ELSE (CAST(net AS DOUBLE) - royalties - tax - cogs) / CAST(net AS DOUBLE) END AS margin_pct,
       shrinkage, shrinkage_value, opening_qty, produced, production_cost, closing_qty, own_value, third_value, stock_value, opening_value
FROM c
