-- Launch against backlist net revenue at 6 and 12 months, plus freight, per month with lines.
WITH l AS (SELECT DISTINCT *, CAST(date_trunc('month', issue_date) AS DATE) AS month FROM invoice_lines),
fr AS (SELECT month, sum(net) AS freight FROM l WHERE trim(title) = 'Freight' GROUP BY month),
t AS (SELECT trim(isbn) AS isbn, month, sum(net) AS net FROM l
      WHERE coalesce(trim(title) = 'Freight', false) = false
        AND (trim(isbn) IS NULL OR trim(isbn) NOT IN (SELECT trim(isbn) FROM products WHERE collection = 'Programme'))
      GROUP BY 1, 2 HAVING sum(net) <> 0),
c AS (SELECT t.month, t.net, (year(t.month) * 12 + month(t.month)) - (year(p.launch_date) * 12 + month(p.launch_date)) AS age
      FROM t LEFT JOIN products p ON trim(p.isbn) = t.isbn),
s AS (SELECT month, sum(net) FILTER (WHERE age < 6) AS l6, sum(net) FILTER (WHERE age IS NULL OR age >= 6) AS b6,
             sum(net) FILTER (WHERE age < 12) AS l12, sum(net) FILTER (WHERE age IS NULL OR age >= 12) AS b12 FROM c GROUP BY month)
SELECT m.month, CAST(coalesce(l6, 0) AS DECIMAL(18,2)) AS launch_6, CAST(coalesce(b6, 0) AS DECIMAL(18,2)) AS backlist_6,
       CAST(coalesce(l12, 0) AS DECIMAL(18,2)) AS launch_12, CAST(coalesce(b12, 0) AS DECIMAL(18,2)) AS backlist_12,
       CAST(coalesce(freight, 0) AS DECIMAL(18,2)) AS freight
FROM (SELECT DISTINCT month FROM l) m LEFT JOIN s USING (month) LEFT JOIN fr USING (month)
