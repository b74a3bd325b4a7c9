-- with: _lifecycle
, y AS (SELECT * FROM lifecycle WHERE year(month) = 2023 AND class = 'backlist'),
top AS (SELECT isbn FROM (SELECT isbn, sum(net) AS t FROM y GROUP BY isbn) ORDER BY t DESC, isbn LIMIT 30),
lab AS (SELECT CASE WHEN isbn IN (SELECT isbn FROM top) THEN title ELSE 'Others' END AS title, month, net FROM y),
per AS (SELECT title, month, sum(net) AS net FROM lab GROUP BY 1, 2)
SELECT title, month, CAST(net AS DECIMAL(18,2)) AS net FROM per
UNION ALL SELECT title, NULL, CAST(sum(net) AS DECIMAL(18,2)) FROM per GROUP BY title
UNION ALL SELECT 'Total', month, CAST(sum(net) AS DECIMAL(18,2)) FROM per GROUP BY month
UNION ALL SELECT 'Total', NULL, CAST(sum(net) AS DECIMAL(18,2)) FROM per HAVING count(*) > 0
