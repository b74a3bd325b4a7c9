-- Distinct lines, strings trimmed, with the operation of the matching header (smallest doc_no).
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
h AS (SELECT issue_date, CASE WHEN trim(company) = 'LUMEN EDITORIAL LTDA' THEN 1 ELSE 2 END AS branch,
             TRY_CAST(trim(invoice_no) AS BIGINT) AS inv, trim(tax_id) AS tax, doc_no, trim(operation) AS operation
      FROM invoice_headers WHERE trim(series) <> 'CC'),
hk AS (SELECT issue_date, branch, inv, tax, arg_min(operation, doc_no) AS operation FROM h WHERE inv <> 0 GROUP BY ALL)
SELECT l.issue_date, l.branch, trim(l.series) AS series, l.invoice_no, l.item_no, trim(l.isbn) AS isbn, trim(l.title) AS title,
       trim(l.customer_name) AS customer_name, trim(l.customer_group) AS customer_group, trim(l.tax_id) AS tax_id,
       l.gross, l.net, l.units, l.own_delta, l.third_delta, trim(l.fiscal_code) AS fiscal_code, hk.operation
FROM l LEFT JOIN hk ON hk.issue_date = l.issue_date AND hk.branch = l.branch AND hk.inv = l.invoice_no AND hk.tax = trim(l.tax_id)
