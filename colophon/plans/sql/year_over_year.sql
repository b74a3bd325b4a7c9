-- Monthly 2024 net revenue against 2023 (no freight), year-to-date sums, growth and gap.
WITH l AS (SELECT DISTINCT * FROM invoice_lines WHERE trim(title) <> 'Freight' AND year(issue_date) IN (2023, 2024)),
m AS (SELECT month(issue_date) AS month, sum(net) FILTER (WHERE year(issue_date) = 2024) AS cur,
             sum(net) FILTER (WHERE year(issue_date) = 2023) AS prev FROM l GROUP BY 1),
reach AS (SELECT max(month(issue_date)) AS r FROM l WHERE year(issue_date) = 2024),
g AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month),
j AS (SELECT g.month, CAST(coalesce(cur, 0) AS DECIMAL(18,2)) AS c, CAST(coalesce(prev, 0) AS DECIMAL(18,2)) AS p FROM g LEFT JOIN m USING (month)),
y AS (SELECT *, sum(c) OVER (ORDER BY month) AS yc, sum(p) OVER (ORDER BY month) AS yp FROM j)
SELECT month, CASE WHEN month <= r THEN c END AS net_current, p AS net_previous,
       CAST(CASE WHEN month <= r THEN yc END AS DECIMAL(18,2)) AS ytd_current, CAST(yp AS DECIMAL(18,2)) AS ytd_previous,
       CASE WHEN month <= r AND p <> 0 THEN CAST(c AS DOUBLE) / CAST(p AS DOUBLE) - 1 END AS growth,
       CASE WHEN month <= r AND yp <> 0 THEN CAST(yc AS DOUBLE) / CAST(yp AS DOUBLE) - 1 END AS ytd_growth,
       CAST(CASE WHEN month <= r THEN yc - yp END AS DECIMAL(18,2)) AS gap
FROM y, reach
