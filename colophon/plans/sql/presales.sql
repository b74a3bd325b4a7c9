-- Gap-filled monthly quantity and amount of distinct pre-sale ERP lines.
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS rn FROM erp_lines) WHERE rn = 1),
m AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS month, sum(quantity) AS q, sum(amount) AS a
      FROM e WHERE trim(operation) = 'PRE-SALE' GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT s.month, CAST(coalesce(q, 0) AS BIGINT) AS quantity, CAST(coalesce(a, 0) AS DECIMAL(18,2)) AS amount FROM s LEFT JOIN m USING (month)
