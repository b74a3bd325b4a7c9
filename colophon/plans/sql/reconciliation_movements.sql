-- ERP lines without an electronic invoice, printer receipts and adjustments, and invoice lines that count as moving no stock.
WITH e AS (SELECT DISTINCT ON (source_file, row_no) * FROM erp_lines),
m AS (SELECT e.*, trim(e.operation) AS op, trim(h.series) AS series, h.status, h.e_invoice_key, h.doc_no AS headed
      FROM e LEFT JOIN invoice_headers h ON h.doc_no = e.doc_no
      WHERE h.doc_no IS NULL OR (trim(h.series) <> 'CC' AND h.status <> 16 AND h.doc_type <> 3)),
k AS (SELECT 'manual' AS kind, * FROM m WHERE status = 27 AND trim(e_invoice_key) = ''
      UNION ALL SELECT 'production', * FROM m WHERE op = 'PRINTER RECEIPT'
      UNION ALL SELECT 'adjustment', * FROM m WHERE op IN ('STOCK COUNT ADJUSTMENT', 'TRANSFER TO DEPOT', 'TRANSFER FROM DEPOT',
                                                          'REPAIR SHIPMENT', 'REPAIR RETURN')),
b AS (SELECT k.*, CASE WHEN trim(company) = 'LUMEN EDITORIAL LTDA' THEN 1 ELSE 2 END AS branch,
             TRY_CAST(trim(invoice_no) AS BIGINT) AS inv FROM k),
n AS (SELECT DISTINCT issue_date, TRY_CAST(trim(invoice_no) AS BIGINT) AS inv FROM invoice_headers WHERE doc_type = 3)
SELECT kind, issue_date, branch, series, inv AS invoice_no,
       row_number() OVER (PARTITION BY kind, issue_date, branch, series, inv ORDER BY source_file, row_no) AS item_no, isbn,
       quantity * sales_factor AS units, quantity * own_factor AS own_delta, quantity * third_factor AS third_delta
FROM b LEFT JOIN operation_rules r ON trim(r.operation) = b.op
UNION ALL
SELECT 'neutralised', issue_date, branch, series, invoice_no, item_no, isbn, units, own_delta, third_delta
FROM (SELECT DISTINCT * FROM invoice_lines) l
WHERE (own_delta <> 0 OR third_delta <> 0)
  AND (trim(fiscal_code) IN ('1949', '2949', '5949', '6949', '7949')
       OR EXISTS (SELECT 1 FROM n WHERE n.issue_date = l.issue_date AND n.inv = l.invoice_no AND n.inv <> 0))
