-- Invoice-side minus ERP-side sales, own and third-party stock per isbn and month; non-zero rows only.
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS rn FROM erp_lines) WHERE rn = 1),
r AS (SELECT trim(operation) AS operation, sales_factor, own_factor, third_factor FROM operation_rules),
eh AS (SELECT e.*, trim(h.series) AS hseries, h.status, h.doc_type, trim(h.e_invoice_key) AS hkey, h.doc_no AS hdoc
       FROM e LEFT JOIN invoice_headers h ON h.doc_no = e.doc_no),
fx AS (SELECT eh.*, r.sales_factor, r.own_factor, r.third_factor FROM eh JOIN r ON r.operation = trim(eh.operation)),
erp AS (SELECT trim(isbn) AS isbn, CAST(date_trunc('month', issue_date) AS DATE) AS month, quantity * sales_factor AS sales,
               CASE WHEN doc_type = 3 THEN 0 ELSE quantity * own_factor END AS own,
               CASE WHEN doc_type = 3 THEN 0 ELSE quantity * third_factor END AS third
        FROM fx WHERE hdoc IS NULL OR (hseries <> 'CC' AND status <> 16)),
extra AS (SELECT trim(isbn) AS isbn, CAST(date_trunc('month', issue_date) AS DATE) AS month, quantity * sales_factor AS sales,
                 quantity * own_factor AS own, quantity * third_factor AS third
          FROM fx WHERE hdoc IS NOT NULL AND doc_type <> 3 AND status = 27 AND coalesce(hkey, '') = ''
          UNION ALL
          SELECT trim(isbn), CAST(date_trunc('month', issue_date) AS DATE), quantity * sales_factor, quantity * own_factor, quantity * third_factor
          FROM fx WHERE hdoc IS NOT NULL AND doc_type <> 3 AND trim(operation) IN ('PRINTER RECEIPT', 'STOCK COUNT ADJUSTMENT',
                'TRANSFER TO DEPOT', 'TRANSFER FROM DEPOT', 'REPAIR SHIPMENT', 'REPAIR RETURN')),
nk AS (SELECT DISTINCT issue_date, TRY_CAST(trim(invoice_no) AS BIGINT) AS inv FROM invoice_headers
       WHERE doc_type = 3 AND TRY_CAST(trim(invoice_no) AS BIGINT) <> 0),
l AS (SELECT DISTINCT * FROM invoice_lines),
inv AS (SELECT trim(l.isbn) AS isbn, CAST(date_trunc('month', l.issue_date) AS DATE) AS month, l.units AS sales,
               CASE WHEN nk.inv IS NOT NULL OR trim(l.fiscal_code) IN ('1949','2949','5949','6949','7949') THEN 0 ELSE l.own_delta END AS own,
               CASE WHEN nk.inv IS NOT NULL OR trim(l.fiscal_code) IN ('1949','2949','5949','6949','7949') THEN 0 ELSE l.third_delta END AS third
        FROM l LEFT JOIN nk ON nk.issue_date = l.issue_date AND nk.inv = l.invoice_no),
u AS (SELECT * FROM inv UNION ALL SELECT * FROM extra UNION ALL SELECT isbn, month, -sales, -own, -third FROM erp),
g AS (SELECT isbn, month, CAST(sum(sales) AS BIGINT) AS sales_diff, CAST(sum(own) AS BIGINT) AS own_diff,
             CAST(sum(third) AS BIGINT) AS third_diff FROM u GROUP BY 1, 2)
SELECT * FROM g WHERE sales_diff <> 0 OR own_diff <> 0 OR third_diff <> 0
