-- with: _lifecycle
, l AS (SELECT year(issue_date) AS year, net, trim(title) = 'Freight' AS freight,
               trim(isbn) IN (SELECT trim(isbn) FROM products WHERE collection = 'Programme') AS programme FROM inv),
y AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM l),
n AS (SELECT year, sum(net) FILTER (WHERE NOT freight) AS total, sum(net) FILTER (WHERE freight) AS freight,
             sum(net) FILTER (WHERE NOT freight AND programme IS NOT TRUE) AS plain FROM l GROUP BY year),
t AS (SELECT year(launch_month) AS year, count(DISTINCT isbn) FILTER (WHERE NOT digital) AS p, count(DISTINCT isbn) FILTER (WHERE digital) AS d
      FROM lifecycle GROUP BY 1)
SELECT y.year, coalesce(total, 0) AS net_total, coalesce(plain, 0) AS net_without_programme, coalesce(freight, 0) AS freight,
       coalesce(p, 0) AS launched_print, coalesce(d, 0) AS launched_digital, sum(coalesce(p, 0) + coalesce(d, 0)) OVER (ORDER BY y.year) AS cumulative_titles
FROM y LEFT JOIN n ON n.year = y.year LEFT JOIN t ON t.year = y.year
