-- Monthly sales per title with later editions counted for the edition they continue.
WITH s AS (SELECT trim(isbn) AS own, CAST(date_trunc('month', issue_date) AS DATE) AS month, trim(title) AS ltitle, units, gross, net
           FROM (SELECT DISTINCT * FROM invoice_lines) WHERE units <> 0 AND trim(title) <> 'Freight' AND isbn IS NOT NULL
             AND trim(isbn) NOT IN (SELECT trim(isbn) FROM products WHERE collection = 'Programme')),
a AS (SELECT DISTINCT trim(isbn) AS own, trim(first_isbn) AS first_isbn FROM edition_aliases),
g AS (SELECT coalesce(a.first_isbn, s.own) AS isbn, month, min(ltitle) AS ltitle, sum(units) AS units, sum(gross) AS gross, sum(net) AS net
      FROM s LEFT JOIN a USING (own) GROUP BY 1, 2),
t AS (SELECT g.*, coalesce(p.title, ltitle) AS title, min(month) FILTER (WHERE units <> 0) OVER (PARTITION BY g.isbn) AS launch_month
      FROM g LEFT JOIN products p ON trim(p.isbn) = g.isbn)
SELECT isbn, month, title, units, gross, net, launch_month, regexp_matches(title, '(?i)e-?book|e-?pub') AS digital,
       CASE WHEN month < launch_month + INTERVAL 6 MONTH THEN 'launch' ELSE 'backlist' END AS class FROM t
