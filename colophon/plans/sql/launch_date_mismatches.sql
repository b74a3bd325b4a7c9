-- Titles whose first month with non-zero revenue is not the registered launch month.
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
m AS (SELECT trim(isbn) AS isbn, CAST(date_trunc('month', issue_date) AS DATE) AS month, sum(net) AS net FROM l
      WHERE trim(title) <> 'Freight' AND isbn IS NOT NULL GROUP BY 1, 2),
f AS (SELECT isbn, min(month) AS first_revenue_month FROM m WHERE net <> 0 GROUP BY isbn)
SELECT f.isbn, p.title, f.first_revenue_month, p.launch_date FROM f LEFT JOIN products p ON trim(p.isbn) = f.isbn
WHERE p.launch_date IS NULL OR CAST(date_trunc('month', p.launch_date) AS DATE) <> f.first_revenue_month
