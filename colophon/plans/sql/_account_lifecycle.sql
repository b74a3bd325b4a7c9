-- Shared steps: the title lifecycle computed over one account's (MEGASHELF) lines only.
WITH inv AS (SELECT DISTINCT * FROM invoice_lines WHERE trim(customer_group) = 'MEGASHELF'),
s AS (SELECT trim(isbn) AS isbn, CAST(date_trunc('month', issue_date) AS DATE) AS month, trim(title) AS ltitle, units, gross, net
      FROM inv WHERE units <> 0 AND trim(title) <> 'Freight' AND isbn IS NOT NULL
        AND trim(isbn) NOT IN (SELECT trim(isbn) FROM products WHERE collection = 'Programme')),
pm AS (SELECT s.isbn, s.month, min(ltitle) AS ltitle, sum(units) AS units, CAST(sum(gross) AS DECIMAL(18,2)) AS gross,
              CAST(sum(net) AS DECIMAL(18,2)) AS net FROM s GROUP BY 1, 2),
lc AS (SELECT pm.isbn, pm.month, coalesce(p.title, pm.ltitle) AS title, CAST(pm.units AS BIGINT) AS units, pm.gross, pm.net,
              min(CASE WHEN pm.units <> 0 THEN pm.month END) OVER (PARTITION BY pm.isbn) AS launch_month
       FROM pm LEFT JOIN products p ON trim(p.isbn) = pm.isbn),
lifecycle AS (SELECT *, CASE WHEN (year(month) * 12 + month(month)) - (year(launch_month) * 12 + month(launch_month)) < 6
                          THEN 'launch' ELSE 'backlist' END AS class FROM lc)
