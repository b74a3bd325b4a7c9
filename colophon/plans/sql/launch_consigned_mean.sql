-- with: _launch
, r AS (SELECT b.tisbn AS isbn, b.month, sum(third_delta) OVER (PARTITION BY b.tisbn, b.month
               ORDER BY issue_date, branch, invoice_no, item_no, series ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r FROM b),
m AS (SELECT r.isbn, lm.launch_month,
             avg(r) FILTER (WHERE month < launch_month + INTERVAL 4 MONTH) AS m4,
             avg(r) FILTER (WHERE month < launch_month + INTERVAL 6 MONTH) AS m6,
             avg(r) FILTER (WHERE month < launch_month + INTERVAL 12 MONTH) AS m12
      FROM r JOIN lm USING (isbn) GROUP BY 1, 2)
SELECT isbn, CASE WHEN launch_month < last - INTERVAL 3 MONTH THEN m4 END AS mean_4,
       CASE WHEN launch_month < last - INTERVAL 6 MONTH THEN m6 END AS mean_6,
       CASE WHEN launch_month < last - INTERVAL 12 MONTH THEN m12 END AS mean_12 FROM m, lastm
