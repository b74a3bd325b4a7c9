-- Per book: first run, initial run (first run's month and the next), totals and unit costs.
WITH r AS (SELECT trim(isbn) AS isbn, cost, quantity, run_date FROM print_runs),
f AS (SELECT isbn, min(run_date) AS first_run_date FROM r GROUP BY isbn)
SELECT r.isbn, f.first_run_date,
  CAST(sum(quantity) FILTER (WHERE date_trunc('month', run_date) BETWEEN date_trunc('month', f.first_run_date)
       AND date_trunc('month', f.first_run_date) + INTERVAL 1 MONTH) AS BIGINT) AS initial_quantity,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(cost) AS DECIMAL(18,2)) AS total_cost,
  CAST(sum(cost) AS DOUBLE) / sum(quantity) AS unit_cost,
  CAST(sum(cost) FILTER (WHERE run_date = f.first_run_date) AS DOUBLE) / sum(quantity) FILTER (WHERE run_date = f.first_run_date) AS first_unit_cost
FROM r JOIN f USING (isbn) GROUP BY r.isbn, f.first_run_date
