-- One amount per cost centre and month from parenthesised groups of Brazilian-notation amounts.
WITH g AS (SELECT cost_center, start_month, unnest(regexp_extract_all(amounts, '\(([^)]*)\)', 1)) AS txt,
                  generate_subscripts(regexp_extract_all(amounts, '\(([^)]*)\)', 1), 1) - 1 AS k
           FROM expense_series)
SELECT cost_center, CAST(start_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
       CAST(replace(replace(regexp_replace(txt, '\s+', '', 'g'), '.', ''), ',', '.') AS DECIMAL(18,2)) AS amount
FROM g
