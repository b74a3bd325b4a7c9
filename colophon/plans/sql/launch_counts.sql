-- Registered launches per month, print against digital, gap-filled, with a running total.
WITH p AS (SELECT CAST(date_trunc('month', launch_date) AS DATE) AS month, regexp_matches(title, '(?i)e-?book|e-?pub') AS dig
           FROM products WHERE launch_date IS NOT NULL AND trim(isbn) > '9' AND trim(isbn) < 'A'),
m AS (SELECT month, count(*) FILTER (WHERE NOT dig) AS pr, count(*) FILTER (WHERE dig) AS dg FROM p GROUP BY month),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT s.month, CAST(coalesce(pr, 0) AS BIGINT) AS print, CAST(coalesce(dg, 0) AS BIGINT) AS digital,
       CAST(sum(coalesce(pr, 0) + coalesce(dg, 0)) OVER (ORDER BY s.month) AS BIGINT) AS cumulative
FROM s LEFT JOIN m USING (month)
