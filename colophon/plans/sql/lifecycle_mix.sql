-- Revenue and distinct titles per month and launch class, with titles launched that month.
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
s AS (SELECT trim(l.isbn) AS isbn, CAST(date_trunc('month', l.issue_date) AS DATE) AS month, l.net, p.launch_date
      FROM l LEFT JOIN products p ON trim(p.isbn) = trim(l.isbn)
      WHERE trim(l.title) <> 'Freight' AND (trim(l.isbn) IS NULL OR trim(l.isbn) NOT IN (SELECT trim(isbn) FROM products WHERE collection = 'Programme'))),
c AS (SELECT *, CASE WHEN (year(month) * 12 + month(month)) - (year(launch_date) * 12 + month(launch_date)) < 6 THEN 'launch' ELSE 'backlist' END AS class FROM s),
mix AS (SELECT month, class, CAST(sum(net) AS DECIMAL(18,2)) AS net, count(DISTINCT isbn) AS titles FROM c GROUP BY 1, 2),
la AS (SELECT CAST(date_trunc('month', launch_date) AS DATE) AS month, count(*) AS launched FROM products WHERE launch_date IS NOT NULL GROUP BY 1)
SELECT mix.month, class, net, titles, CAST(coalesce(launched, 0) AS BIGINT) AS launched FROM mix LEFT JOIN la USING (month)
