-- with: _ledger
, mm AS (SELECT product, customer_name, CAST(date_trunc('month', movement_date) AS DATE) AS month,
                sum(third_in - third_out + event_in - event_out) AS net
         FROM spliced WHERE third_in <> 0 OR third_out <> 0 OR event_in <> 0 OR event_out <> 0 GROUP BY 1, 2, 3),
tx AS (SELECT trim(customer_name) AS name, min(trim(tax_id)) AS tax FROM invoice_headers GROUP BY 1),
gp AS (SELECT trim(tax_id) AS tax, min(customer_group) AS grp FROM customers WHERE customer_group IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(gp.grp, mm.customer_name) AS customer_group, n.title, n.isbn, mm.month, mm.net
      FROM mm JOIN names n ON n.k = upper(trim(mm.product)) LEFT JOIN tx ON tx.name = mm.customer_name LEFT JOIN gp ON gp.tax = tx.tax),
a AS (SELECT customer_group, title, month, sum(net) AS net, min(isbn) AS isbn FROM j GROUP BY 1, 2, 3),
b AS (SELECT *, sum(net) OVER (PARTITION BY customer_group, title ORDER BY month) AS balance FROM a),
v AS (SELECT isbn, last_day(d) AS month_end, arg_max(unit_cost, d) AS unit_cost FROM cal_ledger GROUP BY 1, 2)
SELECT b.customer_group, b.month, b.title, CAST(b.balance AS BIGINT) AS balance, b.balance * v.unit_cost AS value
FROM b LEFT JOIN v ON v.isbn = b.isbn AND v.month_end = last_day(b.month)
