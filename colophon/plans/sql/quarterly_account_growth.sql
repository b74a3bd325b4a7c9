-- Net revenue per customer group and quarter beside that of the same quarter a year earlier.
WITH q AS (SELECT coalesce(trim(customer_group), trim(customer_name)) AS customer_group, CAST(date_trunc('quarter', issue_date) AS DATE) AS quarter,
                  sum(net) AS net FROM (SELECT DISTINCT * FROM invoice_lines) WHERE trim(title) <> 'Freight' GROUP BY 1, 2),
k AS (SELECT customer_group, quarter FROM q
      UNION SELECT customer_group, CAST(quarter + INTERVAL 1 YEAR AS DATE) FROM q WHERE quarter + INTERVAL 1 YEAR <= (SELECT max(quarter) FROM q))
SELECT k.customer_group, k.quarter, coalesce(c.net, 0) AS net_current, coalesce(p.net, 0) AS net_previous,
       coalesce(c.net, 0) - coalesce(p.net, 0) AS difference, CAST(coalesce(c.net, 0) AS DOUBLE) / nullif(CAST(p.net AS DOUBLE), 0) - 1 AS growth
FROM k LEFT JOIN q c ON c.customer_group = k.customer_group AND c.quarter = k.quarter
       LEFT JOIN q p ON p.customer_group = k.customer_group AND p.quarter + INTERVAL 1 YEAR = k.quarter
