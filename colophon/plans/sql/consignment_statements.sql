-- with: _ledger
, cut AS (SELECT trim(tax_id) AS tax, min(cutoff_date) AS cutoff FROM customers GROUP BY 1),
moved AS (SELECT trim(h.tax_id) AS tax_id, trim(e.isbn) AS isbn, e.issue_date AS day, r.nature, e.quantity AS q
          FROM (SELECT DISTINCT ON (source_file, row_no) * FROM erp_lines) e
          JOIN invoice_headers h ON h.doc_no = e.doc_no JOIN operation_rules r ON trim(r.operation) = trim(e.operation)
          LEFT JOIN cut ON cut.tax = trim(h.tax_id)
          WHERE r.nature LIKE 'consignment%' AND e.quantity <> 0
            AND greatest(h.issue_date, coalesce(h.end_date, DATE '2000-01-01')) >= CASE WHEN cut.tax IS NULL THEN DATE '2000-01-01' ELSE cut.cutoff END),
cost AS (SELECT isbn, d, unit_cost FROM cal_ledger WHERE unit_cost IS NOT NULL),
priced AS (SELECT moved.*, coalesce(cost.unit_cost, 0) AS unit_cost FROM moved ASOF LEFT JOIN cost ON cost.isbn = moved.isbn AND moved.day >= cost.d),
per AS (SELECT tax_id, isbn, CAST(date_trunc('month', day) AS DATE) AS month,
               coalesce(sum(q) FILTER (WHERE nature = 'consignment_sent'), 0) AS sent, coalesce(sum(q) FILTER (WHERE nature = 'consignment_returned'), 0) AS returned,
               coalesce(sum(q) FILTER (WHERE nature = 'consignment_sold'), 0) AS sold,
               coalesce(sum(q * unit_cost) FILTER (WHERE nature = 'consignment_sent'), 0) AS sent_value,
               coalesce(sum(q * unit_cost) FILTER (WHERE nature = 'consignment_returned'), 0) AS returned_value,
               coalesce(sum(q * unit_cost) FILTER (WHERE nature = 'consignment_sold'), 0) AS sold_value
        FROM priced GROUP BY 1, 2, 3)
SELECT *, sum(sent - returned - sold) OVER (PARTITION BY tax_id, isbn ORDER BY month) AS closing,
       sum(sent - returned - sold) OVER (PARTITION BY tax_id, isbn ORDER BY month) - (sent - returned - sold) AS opening FROM per
