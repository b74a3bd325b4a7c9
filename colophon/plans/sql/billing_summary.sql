-- Monthly billing-export totals of items with an isbn beside invoice-table totals.
WITH e AS (SELECT CAST(regexp_extract(source_file, 'billing-(\d{4}-\d{2})', 1) || '-01' AS DATE) AS month,
                  sum(quantity) AS q, sum(amount) AS a FROM billing_items
           WHERE isbn IS NOT NULL AND length(trim(isbn)) > 0 GROUP BY 1),
l AS (SELECT DISTINCT * FROM invoice_lines),
i AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS month,
             sum(units) FILTER (WHERE trim(title) <> 'Freight') AS u, sum(net) FILTER (WHERE trim(title) <> 'Freight') AS n,
             sum(net) FILTER (WHERE trim(title) = 'Freight') AS f FROM l GROUP BY 1)
SELECT coalesce(e.month, i.month) AS month, CAST(coalesce(q, 0) AS BIGINT) AS export_quantity,
       CAST(coalesce(a, 0) AS DECIMAL(18,2)) AS export_amount, CAST(coalesce(u, 0) AS BIGINT) AS invoice_units,
       CAST(coalesce(n, 0) AS DECIMAL(18,2)) AS invoice_net, CAST(coalesce(f, 0) AS DECIMAL(18,2)) AS invoice_freight
FROM e FULL JOIN i ON e.month = i.month
