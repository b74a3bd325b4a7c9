-- with: _account_lifecycle
, m AS (SELECT class, month(month) AS month, sum(net) FILTER (WHERE year(month) = 2024) AS cur,
               sum(net) FILTER (WHERE year(month) = 2023) AS prev FROM lifecycle WHERE year(month) IN (2023, 2024) GROUP BY 1, 2),
grid AS (SELECT c AS class, CAST(unnest(range(1, 13)) AS INTEGER) AS month FROM (VALUES ('launch'), ('backlist')) v(c)),
j AS (SELECT grid.class, grid.month, CAST(coalesce(cur, 0) AS DECIMAL(18,2)) AS net_current,
             CAST(coalesce(prev, 0) AS DECIMAL(18,2)) AS net_previous FROM grid LEFT JOIN m USING (class, month)),
k AS (SELECT *, CAST(net_current - net_previous AS DECIMAL(18,2)) AS difference,
             CAST(sum(net_current - net_previous) OVER (PARTITION BY class ORDER BY month) AS DECIMAL(18,2)) AS running_difference,
             sum(net_previous) OVER (PARTITION BY class ORDER BY month) AS run_prev FROM j)
SELECT class, month, net_current, net_previous, difference, running_difference,
       CASE WHEN run_prev = 0 THEN NULL ELSE CAST(running_difference AS DOUBLE) / CAST(run_prev AS DOUBLE) END AS running_variance FROM k
