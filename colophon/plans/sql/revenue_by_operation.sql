-- Net revenue per operation class and fiscal code, plus a class total (fiscal_code null).
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
c AS (SELECT l.net, r.op_class, l.fiscal_code FROM l JOIN operation_rules r ON r.fiscal_code = l.fiscal_code)
SELECT op_class, fiscal_code, CAST(sum(net) AS DECIMAL(18,2)) AS net FROM c GROUP BY op_class, fiscal_code
UNION ALL
SELECT op_class, NULL, CAST(sum(net) AS DECIMAL(18,2)) FROM c GROUP BY op_class
