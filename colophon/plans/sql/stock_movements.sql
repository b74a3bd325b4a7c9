-- Physical, consigned and event movements per isbn, issue date and operation.
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS rn FROM erp_lines) WHERE rn = 1),
c AS (SELECT trim(tax_id) AS tax, min(cutoff_date) AS cutoff FROM customers GROUP BY 1),
j AS (SELECT trim(e.isbn) AS isbn, e.issue_date, trim(e.operation) AS operation, e.quantity, h.doc_type, r.nature,
             CASE WHEN c.tax IS NULL THEN DATE '2000-01-01' ELSE c.cutoff END AS cutoff, h.issue_date AS h_issue, h.end_date
      FROM e JOIN invoice_headers h ON h.doc_no = e.doc_no
             JOIN operation_rules r ON trim(r.operation) = trim(e.operation)
             LEFT JOIN c ON c.tax = trim(h.tax_id)),
s AS (SELECT isbn, issue_date, operation,
             quantity * CASE doc_type WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END AS physical,
             CASE WHEN coalesce(h_issue >= cutoff OR coalesce(end_date, DATE '2000-01-01') >= cutoff, false)
                  THEN quantity * CASE nature WHEN 'consignment_sent' THEN 1 WHEN 'consignment_returned' THEN -1
                                              WHEN 'consignment_sold' THEN -1 ELSE 0 END ELSE 0 END AS consigned,
             quantity * CASE nature WHEN 'events_sent' THEN 1 WHEN 'events_returned' THEN -1 WHEN 'events_sold' THEN -1 ELSE 0 END AS events
      FROM j)
SELECT isbn, issue_date, operation, CAST(sum(physical) AS BIGINT) AS physical, CAST(sum(consigned) AS BIGINT) AS consigned,
       CAST(sum(events) AS BIGINT) AS events FROM s GROUP BY 1, 2, 3
