-- with: _lifecycle
, y AS (SELECT DISTINCT year(month) AS year FROM lifecycle),
g AS (SELECT year, fmt AS format FROM y, (VALUES ('print'), ('digital')) v(fmt)),
a AS (SELECT year(month) AS year, CASE WHEN digital THEN 'digital' ELSE 'print' END AS format, sum(net) AS net, sum(units) AS units
      FROM lifecycle GROUP BY 1, 2)
SELECT CAST(g.year AS INTEGER) AS year, g.format, CAST(coalesce(a.net, 0) AS DECIMAL(18,2)) AS net, CAST(coalesce(a.units, 0) AS BIGINT) AS units
FROM g LEFT JOIN a USING (year, format)
