-- with: _lifetime
, b AS (SELECT least(CAST(floor(units / 50.0) AS INTEGER) + 1, 20) AS bin FROM lifetime WHERE units >= 0 AND units <= 1000),
g AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin)
SELECT g.bin, (g.bin - 1) * 50.0 AS lower, g.bin * 50.0 AS upper, CAST(count(b.bin) AS BIGINT) AS titles
FROM g LEFT JOIN b USING (bin) GROUP BY g.bin
