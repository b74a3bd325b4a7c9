-- The ten largest 2023 launch and backlist titles by net revenue.
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
s AS (SELECT trim(l.isbn) AS isbn, l.net, l.units,
             CASE WHEN (year(l.issue_date) * 12 + month(l.issue_date)) - (year(p.launch_date) * 12 + month(p.launch_date)) < 6
                  THEN 'launch' ELSE 'backlist' END AS class
      FROM l LEFT JOIN products p ON trim(p.isbn) = trim(l.isbn)
      WHERE trim(l.title) <> 'Freight' AND l.isbn IS NOT NULL AND year(l.issue_date) = 2023
        AND trim(l.isbn) NOT IN (SELECT trim(isbn) FROM products WHERE collection = 'Programme')),
a AS (SELECT class, isbn, CAST(sum(net) AS DECIMAL(18,2)) AS net, sum(units) AS units FROM s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY net DESC, isbn) AS rank FROM a)
SELECT class, CAST(rank AS INTEGER) AS rank, r.isbn, p.title, net, CAST(units AS BIGINT) AS units
FROM r LEFT JOIN products p ON trim(p.isbn) = r.isbn WHERE rank <= 10
