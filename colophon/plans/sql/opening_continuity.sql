-- with: _ledger
, firsts AS (SELECT product, own_balance - own_in + own_out AS own_opening, third_balance - third_in + third_out AS third_opening,
                    event_balance - event_in + event_out AS event_opening
             FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY source_file, row_no) AS rn FROM named
                   WHERE regexp_matches(source_file, 'stock-history-\d{4}-\d{2}(\.[^/]*)?$')) WHERE rn = 1),
led AS (SELECT product, own_balance AS own_ledger, third_balance AS third_ledger, event_balance AS event_ledger
        FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY balance_date DESC) AS rn FROM hist
              WHERE balance_date <= DATE '2022-12-31') WHERE rn = 1),
j AS (SELECT n.isbn, f.product, f.own_opening, f.third_opening, f.event_opening, l.own_ledger, l.third_ledger, l.event_ledger
      FROM firsts f JOIN names n ON n.k = upper(trim(f.product)) LEFT JOIN led l ON l.product = f.product
      WHERE n.isbn > '9' AND n.isbn < 'A')
SELECT * FROM j WHERE own_opening IS DISTINCT FROM own_ledger OR third_opening IS DISTINCT FROM third_ledger
   OR event_opening IS DISTINCT FROM event_ledger
