-- Monthly net revenue with and without programme titles, gap months as 0.
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
m AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS month, sum(net) AS net_total,
             coalesce(sum(net) FILTER (WHERE trim(isbn) IS NULL OR trim(isbn) NOT IN
               (SELECT trim(isbn) FROM products WHERE collection = 'Programme')), 0) AS net_without_programme
      FROM l GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT s.month, CAST(coalesce(net_total, 0) AS DECIMAL(18,2)) AS net_total,
       CAST(coalesce(net_without_programme, 0) AS DECIMAL(18,2)) AS net_without_programme
FROM s LEFT JOIN m USING (month)
