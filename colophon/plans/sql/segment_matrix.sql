-- Net revenue per segment and operation class since 2020, with a 'Total' column, top 50 segments.
WITH l AS (SELECT DISTINCT * FROM invoice_lines WHERE issue_date >= DATE '2020-01-01'),
ch AS (SELECT trim(tax_id) AS t, bool_or(coalesce(channel = 'distributor', false)) AS dist,
              bool_or(coalesce(channel = 'outlet', false)) AS outlet FROM customers GROUP BY 1),
sg AS (SELECT CASE WHEN trim(l.customer_group) = 'HOUSE EVENTS' THEN 'Individuals'
                   WHEN trim(l.customer_group) = 'GRAND FOLIO' THEN 'Large bookshops'
                   WHEN coalesce(ch.dist, false) THEN 'Distributors'
                   WHEN coalesce(ch.outlet, false) THEN 'Outlets'
                   WHEN length(trim(l.tax_id)) = 11 THEN 'Individuals'
                   WHEN trim(l.customer_group) = 'NATIONAL SCHOOL BOOK FUND' THEN 'Public sales'
                   ELSE coalesce(trim(l.customer_group), trim(l.customer_name)) END AS segment, r.op_class, l.net
       FROM l LEFT JOIN ch ON ch.t = trim(l.tax_id) JOIN operation_rules r ON r.fiscal_code = l.fiscal_code),
t AS (SELECT segment, sum(net) AS total FROM sg GROUP BY 1 ORDER BY total DESC, segment LIMIT 50)
SELECT segment, op_class AS "column", CAST(sum(net) AS DECIMAL(18,2)) AS net FROM sg WHERE segment IN (SELECT segment FROM t) GROUP BY 1, 2
UNION ALL SELECT segment, 'Total', CAST(total AS DECIMAL(18,2)) FROM t
