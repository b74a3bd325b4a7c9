-- Shared steps: distinct book lines, each book's launch month and horizon sums.
WITH inv AS (SELECT DISTINCT * FROM invoice_lines),
lastm AS (SELECT CAST(max(date_trunc('month', issue_date)) AS DATE) AS last FROM inv),
b AS (SELECT *, trim(isbn) AS tisbn, CAST(date_trunc('month', issue_date) AS DATE) AS month FROM inv
      WHERE trim(isbn) > '9' AND trim(isbn) < 'A'),
bm AS (SELECT tisbn AS isbn, month, sum(units) AS units,
              sum(third_delta) FILTER (WHERE third_delta = -own_delta AND third_delta <> 0) AS cons,
              sum(third_delta) FILTER (WHERE third_delta = -units AND third_delta <> 0) AS sold
       FROM b GROUP BY 1, 2),
lm AS (SELECT isbn, min(month) AS launch_month, arg_min(units, month) AS launch_units FROM bm WHERE units > 0 GROUP BY isbn),
ls AS (SELECT bm.isbn, lm.launch_month, lm.launch_units,
              sum(units) FILTER (WHERE month < launch_month + INTERVAL 1 MONTH) AS u1,
              sum(units) FILTER (WHERE month < launch_month + INTERVAL 4 MONTH) AS u4,
              sum(units) FILTER (WHERE month < launch_month + INTERVAL 6 MONTH) AS u6,
              sum(units) FILTER (WHERE month < launch_month + INTERVAL 12 MONTH) AS u12,
              sum(cons) FILTER (WHERE month < launch_month + INTERVAL 1 MONTH) AS c1,
              sum(sold) FILTER (WHERE month < launch_month + INTERVAL 1 MONTH) AS s1,
              sum(cons) FILTER (WHERE month < launch_month + INTERVAL 4 MONTH) AS c4,
              sum(sold) FILTER (WHERE month < launch_month + INTERVAL 4 MONTH) AS s4,
              sum(cons) FILTER (WHERE month < launch_month + INTERVAL 12 MONTH) AS c12,
              sum(sold) FILTER (WHERE month < launch_month + INTERVAL 12 MONTH) AS s12
       FROM bm JOIN lm USING (isbn) GROUP BY 1, 2, 3),
launch_sales AS (SELECT isbn, launch_month, CAST(launch_units AS BIGINT) AS launch_units,
       CAST(CASE WHEN launch_month < last + INTERVAL 1 MONTH THEN coalesce(u1, 0) END AS BIGINT) AS units_1,
       CAST(CASE WHEN launch_month < last - INTERVAL 3 MONTH THEN coalesce(u4, 0) END AS BIGINT) AS units_4,
       CAST(CASE WHEN launch_month < last - INTERVAL 6 MONTH THEN coalesce(u6, 0) END AS BIGINT) AS units_6,
       CAST(CASE WHEN launch_month < last - INTERVAL 12 MONTH THEN coalesce(u12, 0) END AS BIGINT) AS units_12
       FROM ls, lastm),
launch_consignment AS (SELECT isbn,
       CAST(CASE WHEN launch_month + INTERVAL 1 MONTH < last + INTERVAL 1 MONTH THEN coalesce(c1, 0) END AS BIGINT) AS consigned_1,
       CAST(CASE WHEN launch_month + INTERVAL 1 MONTH < last + INTERVAL 1 MONTH THEN -coalesce(s1, 0) END AS BIGINT) AS sold_1,
       CAST(CASE WHEN launch_month + INTERVAL 4 MONTH < last - INTERVAL 3 MONTH THEN coalesce(c4, 0) END AS BIGINT) AS consigned_4,
       CAST(CASE WHEN launch_month + INTERVAL 4 MONTH < last - INTERVAL 3 MONTH THEN -coalesce(s4, 0) END AS BIGINT) AS sold_4,
       CAST(CASE WHEN launch_month + INTERVAL 12 MONTH < last - INTERVAL 12 MONTH THEN coalesce(c12, 0) END AS BIGINT) AS consigned_12,
       CAST(CASE WHEN launch_month + INTERVAL 12 MONTH < last - INTERVAL 12 MONTH THEN -coalesce(s12, 0) END AS BIGINT) AS sold_12
       FROM ls, lastm),
excluded_titles AS (SELECT trim(isbn) AS isbn FROM products
                 WHERE regexp_matches(title, '(?i)e-?book|e-?pub') OR collection = 'Programme')
