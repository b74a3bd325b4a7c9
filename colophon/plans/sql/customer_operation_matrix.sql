-- Net revenue per customer group and class since 2020-01-01 for the 50 largest groups.
WITH l AS (SELECT DISTINCT * FROM invoice_lines WHERE issue_date >= DATE '2020-01-01'),
c AS (SELECT coalesce(trim(l.customer_group), trim(l.customer_name)) AS g, r.op_class, l.net
      FROM l JOIN operation_rules r ON r.fiscal_code = l.fiscal_code),
t AS (SELECT g, sum(net) AS total FROM c GROUP BY g ORDER BY total DESC, g ASC LIMIT 50)
SELECT g AS customer_group, op_class, CAST(sum(net) AS DECIMAL(18,2)) AS net FROM c WHERE g IN (SELECT g FROM t) GROUP BY g, op_class
UNION ALL
SELECT g, 'Total', CAST(total AS DECIMAL(18,2)) FROM t
