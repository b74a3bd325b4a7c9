-- with: _account_lifecycle
, r AS (SELECT isbn, CAST(date_trunc('quarter', month) AS DATE) AS quarter, title, launch_month, net, units FROM lifecycle WHERE class = 'launch'),
per AS (SELECT isbn, quarter, min(title) AS title, min(launch_month) AS launch_month, CAST(sum(net) AS DECIMAL(18,2)) AS net,
               CAST(sum(units) AS BIGINT) AS units FROM r GROUP BY 1, 2)
SELECT * FROM per
UNION ALL SELECT 'Total', quarter, NULL, NULL, CAST(sum(net) AS DECIMAL(18,2)), CAST(sum(units) AS BIGINT) FROM per GROUP BY quarter
