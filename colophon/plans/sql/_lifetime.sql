-- Shared steps: lifetime units and net per isbn, without freight and programme titles.
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
s AS (SELECT trim(isbn) AS isbn, sum(units) AS units, CAST(sum(net) AS DECIMAL(18,2)) AS net, min(trim(title)) AS ltitle FROM l
      WHERE trim(title) <> 'Freight' AND isbn IS NOT NULL
        AND trim(isbn) NOT IN (SELECT trim(isbn) FROM products WHERE collection = 'Programme') GROUP BY 1),
lifetime AS (SELECT s.isbn, coalesce(p.title, s.ltitle) AS title, s.units, s.net FROM s LEFT JOIN products p ON trim(p.isbn) = s.isbn)
