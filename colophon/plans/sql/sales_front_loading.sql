-- with: _launch
SELECT isbn, CASE WHEN units_4 <> 0 THEN CAST(units_1 AS DOUBLE) / units_4 END AS r_1_4,
       CASE WHEN units_12 <> 0 THEN CAST(units_4 AS DOUBLE) / units_12 END AS r_4_12,
       CASE WHEN units_12 <> 0 THEN CAST(units_6 AS DOUBLE) / units_12 END AS r_6_12
FROM launch_sales WHERE isbn NOT IN (SELECT isbn FROM excluded_titles)
  AND units_1 IS NOT NULL AND units_4 IS NOT NULL AND units_6 IS NOT NULL AND units_12 IS NOT NULL AND units_12 < 1000
