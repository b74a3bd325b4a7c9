-- Shared steps: parse the report grids, splice base and monthly files, daily closing
-- balances per product, then the dense per-ISBN ledger calendar.
WITH g AS (SELECT *, CASE WHEN starts_with(col_a, 'Produto:') THEN trim(substr(col_a, 9)) END AS marker,
                  CASE WHEN regexp_full_match(trim(col_a), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(col_a), '%d/%m/%Y') END AS ts
           FROM stock_report),
f AS (SELECT *, last_value(marker IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS product FROM g),
mv AS (SELECT source_file, row_no, product, CAST(ts AS DATE) AS movement_date, trim(customer_name) AS customer_name,
              coalesce(TRY_CAST(trim(own_in) AS BIGINT), 0) AS own_in, coalesce(TRY_CAST(trim(own_out) AS BIGINT), 0) AS own_out,
              coalesce(TRY_CAST(trim(own_balance) AS BIGINT), 0) AS own_balance,
              coalesce(TRY_CAST(trim(third_in) AS BIGINT), 0) AS third_in, coalesce(TRY_CAST(trim(third_out) AS BIGINT), 0) AS third_out,
              coalesce(TRY_CAST(trim(third_balance) AS BIGINT), 0) AS third_balance,
              coalesce(TRY_CAST(trim(event_in) AS BIGINT), 0) AS event_in, coalesce(TRY_CAST(trim(event_out) AS BIGINT), 0) AS event_out,
              coalesce(TRY_CAST(trim(event_balance) AS BIGINT), 0) AS event_balance
       FROM f WHERE ts IS NOT NULL),
named AS (SELECT * FROM mv WHERE product IS NOT NULL),
latest_base AS (SELECT product, max(source_file) AS lb FROM named
                WHERE regexp_matches(source_file, 'stock-history-\d{2}(\.[^/]*)?$') GROUP BY product),
spliced AS (SELECT n.* FROM named n JOIN latest_base b ON b.product = n.product AND n.source_file = b.lb
            WHERE n.movement_date < DATE '2023-01-01'
            UNION ALL SELECT * FROM named WHERE regexp_matches(source_file, 'stock-history-\d{4}-\d{2}(\.[^/]*)?$')),
hist AS (SELECT product, movement_date AS balance_date, own_balance, third_balance, event_balance, source_file, row_no
         FROM (SELECT *, row_number() OVER (PARTITION BY product, movement_date ORDER BY source_file DESC, row_no DESC) AS rn
               FROM spliced) WHERE rn = 1),
names AS (SELECT upper(trim(erp_name)) AS k, min(trim(isbn)) AS isbn, min(title) AS title FROM products GROUP BY 1 HAVING count(*) = 1),
bal AS (SELECT isbn, balance_date AS d, own_balance AS own, third_balance AS third, event_balance AS event
        FROM (SELECT h.*, n.isbn, row_number() OVER (PARTITION BY n.isbn, h.balance_date ORDER BY h.source_file DESC, h.row_no DESC) AS rn
              FROM hist h JOIN names n ON n.k = upper(trim(h.product))) WHERE rn = 1),
fb AS (SELECT min(d) AS fb FROM bal),
runs AS (SELECT trim(isbn) AS isbn, CASE WHEN run_date < (SELECT fb FROM fb) THEN (SELECT fb FROM fb) ELSE run_date END AS d,
                sum(quantity) AS produced, sum(cost) AS production_cost FROM print_runs GROUP BY 1, 2),
bounds AS (SELECT CAST(CASE WHEN day(fb) = 1 THEN fb - INTERVAL 1 MONTH ELSE date_trunc('month', fb) END AS DATE) AS cs,
                  last_day(greatest((SELECT max(d) FROM bal), (SELECT max(d) FROM runs))) AS ce FROM fb),
isbns AS (SELECT isbn FROM bal UNION SELECT isbn FROM runs),
cal AS (SELECT isbn, CAST(unnest(generate_series(cs, ce, INTERVAL 1 DAY)) AS DATE) AS d FROM isbns, bounds),
inv AS (SELECT DISTINCT * FROM invoice_lines),
sales AS (SELECT trim(isbn) AS isbn, issue_date AS d, sum(units) AS units FROM inv
          WHERE trim(isbn) > '9' AND trim(isbn) < 'A' GROUP BY 1, 2),
base AS (SELECT c.isbn, c.d, b.own, b.third, b.event, r.produced, r.production_cost, CAST(r.production_cost AS DOUBLE) / r.produced AS rate
         FROM cal c LEFT JOIN bal b ON b.isbn = c.isbn AND b.d = c.d LEFT JOIN runs r ON r.isbn = c.isbn AND r.d = c.d),
ff AS (SELECT *,
         min(CASE WHEN own IS NOT NULL OR produced IS NOT NULL THEN d END) OVER (PARTITION BY isbn) AS first_event,
         last_value(own IGNORE NULLS) OVER w AS own_ff, last_value(third IGNORE NULLS) OVER w AS third_ff,
         last_value(event IGNORE NULLS) OVER w AS event_ff, last_value(rate IGNORE NULLS) OVER w AS latest_rate,
         first_value(rate IGNORE NULLS) OVER (PARTITION BY isbn ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_rate
       FROM base WINDOW w AS (PARTITION BY isbn ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
lc AS (SELECT ff.isbn, ff.d, coalesce(own_ff, 0) AS own_balance, coalesce(third_ff, 0) AS third_balance,
              coalesce(event_ff, 0) AS event_balance, coalesce(produced, 0) AS produced,
              CAST(coalesce(production_cost, 0) AS DECIMAL(18,2)) AS production_cost, produced IS NOT NULL AS run_day,
              CASE WHEN ff.d < first_event THEN 0.0 ELSE coalesce(latest_rate, first_rate, 0.0) END AS unit_cost,
              coalesce(s.units, 0) AS units
       FROM ff LEFT JOIN sales s ON s.isbn = ff.isbn AND s.d = ff.d),
lt AS (SELECT *, own_balance + third_balance + event_balance AS total FROM lc),
cal_ledger AS (SELECT *, units * unit_cost AS cogs, total * unit_cost AS stock_value,
                      lag(total) OVER (PARTITION BY isbn ORDER BY d) AS prev_total,
                      CASE WHEN d = (SELECT cs FROM bounds) THEN 0
                           ELSE total - lag(total) OVER (PARTITION BY isbn ORDER BY d) - produced + units END AS shrinkage
               FROM lt),
outside AS (SELECT s.* FROM sales s WHERE NOT EXISTS (SELECT 1 FROM cal_ledger c WHERE c.isbn = s.isbn AND c.d = s.d))
