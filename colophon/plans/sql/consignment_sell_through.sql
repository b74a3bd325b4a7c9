-- with: _launch
, t AS (SELECT isbn, CASE WHEN consigned_1 <> 0 THEN CAST(sold_1 AS DOUBLE) / consigned_1 END AS rate_1,
               CASE WHEN consigned_4 <> 0 THEN CAST(sold_4 AS DOUBLE) / consigned_4 END AS rate_4,
               CASE WHEN consigned_12 <> 0 THEN CAST(sold_12 AS DOUBLE) / consigned_12 END AS rate_12, sold_12
        FROM launch_consignment WHERE isbn NOT IN (SELECT isbn FROM excluded_titles)),
rr AS (SELECT isbn, row_number() OVER (ORDER BY rate_12 DESC, isbn) AS rk FROM t WHERE rate_12 IS NOT NULL),
ru AS (SELECT isbn, row_number() OVER (ORDER BY sold_12 DESC, isbn) AS rk FROM t WHERE sold_12 IS NOT NULL)
SELECT t.*, CAST(CASE WHEN rr.rk <= 10 THEN rr.rk END AS INTEGER) AS rank_rate, CAST(CASE WHEN ru.rk <= 10 THEN ru.rk END AS INTEGER) AS rank_units
FROM t LEFT JOIN rr USING (isbn) LEFT JOIN ru USING (isbn)
