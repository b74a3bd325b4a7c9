-- ERP lines of documents sharing a non-zero invoice number within a company.
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS rn FROM erp_lines) WHERE rn = 1),
n AS (SELECT trim(company) AS company, TRY_CAST(trim(invoice_no) AS BIGINT) AS inv, doc_no, source_file, row_no, isbn FROM e),
d AS (SELECT company, inv FROM (SELECT DISTINCT company, doc_no, inv FROM n WHERE inv IS NOT NULL AND inv <> 0)
      GROUP BY company, inv HAVING count(*) > 1)
SELECT n.company, n.inv AS invoice_no, n.doc_no, n.source_file, n.row_no, n.isbn FROM n JOIN d USING (company, inv)
