-- Movement lines of the report grids with the product named by the nearest header line above.
WITH g AS (SELECT *, CASE WHEN starts_with(col_a, 'Produto:') THEN trim(substr(col_a, 9)) END AS marker,
                  CASE WHEN regexp_full_match(trim(col_a), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(col_a), '%d/%m/%Y') END AS d
           FROM stock_report),
f AS (SELECT *, last_value(marker IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS product FROM g)
SELECT source_file, row_no, product, CAST(d AS DATE) AS movement_date, trim(invoice_no) AS invoice_no,
       trim(customer_name) AS customer_name, trim(operation) AS operation,
       coalesce(TRY_CAST(trim(own_in) AS BIGINT), 0) AS own_in, coalesce(TRY_CAST(trim(own_out) AS BIGINT), 0) AS own_out,
       coalesce(TRY_CAST(trim(own_neutral) AS BIGINT), 0) AS own_neutral, coalesce(TRY_CAST(trim(own_balance) AS BIGINT), 0) AS own_balance,
       coalesce(TRY_CAST(trim(third_in) AS BIGINT), 0) AS third_in, coalesce(TRY_CAST(trim(third_out) AS BIGINT), 0) AS third_out,
       coalesce(TRY_CAST(trim(third_balance) AS BIGINT), 0) AS third_balance, coalesce(TRY_CAST(trim(event_in) AS BIGINT), 0) AS event_in,
       coalesce(TRY_CAST(trim(event_out) AS BIGINT), 0) AS event_out, coalesce(TRY_CAST(trim(event_balance) AS BIGINT), 0) AS event_balance
FROM f WHERE d IS NOT NULL
