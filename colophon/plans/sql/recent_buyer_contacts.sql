-- Distinct e-mails of persons invoiced on or after 2024-01-01.
SELECT DISTINCT lower(trim(email)) AS email FROM customers
WHERE length(trim(tax_id)) = 11 AND email IS NOT NULL AND length(trim(email)) > 0
  AND trim(tax_id) IN (SELECT trim(tax_id) FROM invoice_lines WHERE issue_date >= DATE '2024-01-01' AND tax_id IS NOT NULL)
