-- Item totals and freight per (issue date, invoice number) where ERP and invoices differ by 0.005 or more.
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS rn FROM erp_lines) WHERE rn = 1),
s AS (SELECT issue_date, TRY_CAST(trim(invoice_no) AS BIGINT) AS invoice_no, doc_no,
             CASE WHEN trim(operation) = 'SALES RETURN' THEN -amount ELSE amount END AS amount,
             CASE WHEN trim(operation) = 'SALES RETURN' THEN -freight ELSE freight END AS freight
      FROM e WHERE trim(operation) IN (SELECT trim(operation) FROM operation_rules WHERE sales_factor <> 0)),
ei AS (SELECT issue_date, invoice_no, sum(amount) AS erp_items FROM s GROUP BY 1, 2),
ef AS (SELECT issue_date, invoice_no, sum(f) AS erp_freight FROM (SELECT issue_date, invoice_no, doc_no, max(freight) AS f FROM s GROUP BY 1, 2, 3) GROUP BY 1, 2),
er AS (SELECT coalesce(ei.issue_date, ef.issue_date) AS issue_date, coalesce(ei.invoice_no, ef.invoice_no) AS invoice_no, erp_items, erp_freight
       FROM ei FULL JOIN ef ON ei.issue_date = ef.issue_date AND ei.invoice_no = ef.invoice_no),
l AS (SELECT DISTINCT * FROM invoice_lines WHERE year(issue_date) BETWEEN 2019 AND 2024),
iv AS (SELECT issue_date, invoice_no, sum(net) FILTER (WHERE trim(title) <> 'Freight' AND net <> 0) AS invoice_items,
              sum(net) FILTER (WHERE trim(title) = 'Freight') AS invoice_freight FROM l GROUP BY 1, 2),
b AS (SELECT coalesce(er.issue_date, iv.issue_date) AS issue_date, coalesce(er.invoice_no, iv.invoice_no) AS invoice_no,
             CAST(coalesce(erp_items, 0) AS DECIMAL(18,2)) AS erp_items, CAST(coalesce(invoice_items, 0) AS DECIMAL(18,2)) AS invoice_items,
             CAST(coalesce(erp_freight, 0) AS DECIMAL(18,2)) AS erp_freight, CAST(coalesce(invoice_freight, 0) AS DECIMAL(18,2)) AS invoice_freight
      FROM er FULL JOIN iv ON er.issue_date = iv.issue_date AND er.invoice_no = iv.invoice_no)
SELECT * FROM b WHERE abs(erp_items - invoice_items) >= 0.005 OR abs(erp_freight - invoice_freight) >= 0.005
