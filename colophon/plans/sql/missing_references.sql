-- Distinct keys lacking a reference record, by kind.
WITH p AS (SELECT trim(isbn) AS k, launch_date, royalty_rate FROM products),
sold AS (SELECT DISTINCT trim(isbn) AS k FROM invoice_lines WHERE coalesce(trim(title) = 'Freight', false) = false AND isbn IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'product' AS kind, k AS key FROM sold WHERE k NOT IN (SELECT k FROM p)
  UNION ALL SELECT 'launch_date', k FROM sold WHERE k IN (SELECT k FROM p WHERE launch_date IS NULL)
  UNION ALL SELECT 'royalty', trim(isbn) FROM invoice_lines WHERE trim(isbn) > '9' AND trim(isbn) < 'A'
            AND trim(isbn) IN (SELECT k FROM p WHERE royalty_rate IS NULL)
  UNION ALL SELECT 'customer', trim(tax_id) FROM invoice_lines WHERE tax_id IS NOT NULL
            AND trim(tax_id) NOT IN (SELECT trim(tax_id) FROM customers)
  UNION ALL SELECT 'operation', trim(operation) FROM erp_lines
            WHERE trim(operation) NOT IN (SELECT trim(operation) FROM operation_rules)
  UNION ALL SELECT 'header', CAST(doc_no AS VARCHAR) FROM erp_lines WHERE doc_no NOT IN (SELECT doc_no FROM invoice_headers)
)
