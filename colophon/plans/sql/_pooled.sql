-- Shared steps: sales without freight and programme titles, persons and event sales pooled.
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
s AS (SELECT CASE WHEN length(trim(tax_id)) = 11 OR trim(customer_group) = 'HOUSE EVENTS' THEN 'Individuals'
                  ELSE coalesce(trim(customer_group), trim(customer_name)) END AS customer_group,
             year(issue_date) AS year, net
      FROM l WHERE trim(title) <> 'Freight'
        AND (trim(isbn) IS NULL OR trim(isbn) NOT IN (SELECT trim(isbn) FROM products WHERE collection = 'Programme'))),
yearly AS (SELECT year, customer_group, sum(net) AS net FROM s GROUP BY 1, 2),
overall AS (SELECT customer_group, sum(net) AS net FROM s GROUP BY 1),
tops AS (SELECT NULL AS year, CAST(row_number() OVER (ORDER BY net DESC, customer_group) AS INTEGER) AS rank, customer_group, net
         FROM overall ORDER BY net DESC, customer_group LIMIT 20),
per_year AS (SELECT * FROM (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY net DESC, customer_group) AS INTEGER) AS rank,
                                   customer_group, net FROM yearly) WHERE rank <= 5)
