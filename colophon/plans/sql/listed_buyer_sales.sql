-- Monthly net revenue per public buyer (tax ids of the school book fund), with buyer totals.
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
b AS (SELECT DISTINCT trim(tax_id) AS t FROM l WHERE trim(customer_group) = 'NATIONAL SCHOOL BOOK FUND' AND tax_id IS NOT NULL),
s AS (SELECT trim(tax_id) AS tax_id, CAST(date_trunc('month', issue_date) AS DATE) AS month, sum(net) AS net
      FROM l WHERE trim(tax_id) IN (SELECT t FROM b) GROUP BY 1, 2)
SELECT tax_id, month, CAST(net AS DECIMAL(18,2)) AS net FROM s WHERE net <> 0
UNION ALL SELECT tax_id, NULL, CAST(sum(net) AS DECIMAL(18,2)) FROM s GROUP BY tax_id
