-- with: _launch
, p AS (SELECT * FROM launch_sales WHERE isbn NOT IN (SELECT isbn FROM excluded_titles)),
c AS (SELECT * FROM launch_consignment WHERE isbn NOT IN (SELECT isbn FROM excluded_titles)),
f AS (SELECT * FROM p WHERE units_1 IS NOT NULL AND units_4 IS NOT NULL AND units_6 IS NOT NULL AND units_12 < 1000),
v AS (SELECT 'units_1' AS metric, CAST(units_1 AS DOUBLE) AS x FROM p
      UNION ALL SELECT 'units_4', units_4 FROM p UNION ALL SELECT 'units_12', units_12 FROM p
      UNION ALL SELECT 'r_1_4', CAST(units_1 AS DOUBLE) / nullif(units_4, 0) FROM f
      UNION ALL SELECT 'r_4_12', CAST(units_4 AS DOUBLE) / nullif(units_12, 0) FROM f
      UNION ALL SELECT 'r_6_12', CAST(units_6 AS DOUBLE) / nullif(units_12, 0) FROM f
      UNION ALL SELECT 'rate_1', CAST(sold_1 AS DOUBLE) / nullif(consigned_1, 0) FROM c
      UNION ALL SELECT 'rate_4', CAST(sold_4 AS DOUBLE) / nullif(consigned_4, 0) FROM c
      UNION ALL SELECT 'rate_12', CAST(sold_12 AS DOUBLE) / nullif(consigned_12, 0) FROM c),
q AS (SELECT metric, count(x) AS count, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY metric),
w AS (SELECT q.metric, q.count, q1, median, q3, least(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
             greatest(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker
      FROM q JOIN v ON v.metric = q.metric GROUP BY q.metric, q.count, q1, median, q3)
SELECT w.metric, w.count, lower_whisker, q1, median, q3, upper_whisker, count(*) FILTER (WHERE x < lower_whisker) AS below,
       count(*) FILTER (WHERE x > upper_whisker) AS above
FROM w JOIN v ON v.metric = w.metric GROUP BY w.metric, w.count, lower_whisker, q1, median, q3, upper_whisker
