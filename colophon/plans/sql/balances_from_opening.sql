-- with: _ledger
,
erp_mv AS (SELECT DISTINCT trim(e.isbn) AS isbn, e.issue_date, trim(e.operation) AS operation
       FROM (SELECT DISTINCT ON (source_file, row_no) * FROM erp_lines) e
       JOIN invoice_headers h ON h.doc_no = e.doc_no
       JOIN operation_rules r ON trim(r.operation) = trim(e.operation)),
counts AS (SELECT isbn, min(issue_date) AS count_day FROM erp_mv WHERE operation = 'STOCK COUNT ADJUSTMENT'
           GROUP BY 1 HAVING min(issue_date) < DATE '2021-01-01'),
pr AS (SELECT trim(p.isbn) AS isbn, p.run_date, p.quantity, p.cost, c.count_day,
              coalesce(p.run_date < c.count_day, false) AS is_before FROM print_runs p LEFT JOIN counts c ON c.isbn = trim(p.isbn)),
earlier AS (SELECT isbn, count_day AS day, sum(quantity) AS runs_before_quantity, sum(cost) AS runs_before_cost
            FROM pr WHERE is_before GROUP BY 1, 2),
later AS (SELECT isbn, run_date AS day, quantity AS run_quantity, cost AS run_cost FROM pr WHERE NOT is_before),
upto AS (SELECT b.isbn, e.day, b.d, b.own, b.third, b.event FROM bal b LEFT JOIN earlier e ON e.isbn = b.isbn
         WHERE e.day IS NULL OR b.d <= e.day),
opening AS (SELECT isbn, day, d AS balance_date, own AS own_balance, third AS third_balance, event AS event_balance
            FROM (SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY d DESC) AS rn FROM upto) WHERE rn = 1)
SELECT isbn, balance_date, own_balance, third_balance, event_balance, true AS opening FROM opening
UNION ALL
SELECT b.isbn, b.d, b.own, b.third, b.event, false FROM bal b JOIN earlier e ON e.isbn = b.isbn WHERE b.d > e.day
