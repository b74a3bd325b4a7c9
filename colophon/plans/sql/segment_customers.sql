-- Segment of every distinct invoice line since 2020-01-01, first matching rule wins.
WITH l AS (SELECT DISTINCT * FROM invoice_lines WHERE issue_date >= DATE '2020-01-01'),
ch AS (SELECT trim(tax_id) AS t, bool_or(coalesce(channel = 'distributor', false)) AS dist,
              bool_or(coalesce(channel = 'outlet', false)) AS outlet FROM customers GROUP BY 1)
SELECT l.branch, l.series, l.invoice_no, l.item_no,
  CASE WHEN trim(l.customer_group) = 'HOUSE EVENTS' THEN 'Individuals'
       WHEN trim(l.customer_group) = 'GRAND FOLIO' THEN 'Large bookshops'
       WHEN coalesce(ch.dist, false) THEN 'Distributors'
       WHEN coalesce(ch.outlet, false) THEN 'Outlets'
       WHEN length(trim(l.tax_id)) = 11 THEN 'Individuals'
       WHEN trim(l.customer_group) = 'NATIONAL SCHOOL BOOK FUND' THEN 'Public sales'
       ELSE coalesce(trim(l.customer_group), trim(l.customer_name)) END AS segment,
  l.net
FROM l LEFT JOIN ch ON ch.t = trim(l.tax_id)
