-- with: _launch
, v AS (SELECT 1 AS horizon, units_1 AS value FROM launch_sales WHERE isbn NOT IN (SELECT isbn FROM excluded_titles)
        UNION ALL SELECT 4, units_4 FROM launch_sales WHERE isbn NOT IN (SELECT isbn FROM excluded_titles)
        UNION ALL SELECT 12, units_12 FROM launch_sales WHERE isbn NOT IN (SELECT isbn FROM excluded_titles)),
s AS (SELECT horizon, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
      FROM v WHERE value IS NOT NULL GROUP BY horizon),
f AS (SELECT *, median + 1.5 * (q3 - q1) AS fence FROM s)
SELECT f.*, (SELECT count(*) FROM v WHERE v.horizon = f.horizon AND v.value > f.fence) AS outliers FROM f
