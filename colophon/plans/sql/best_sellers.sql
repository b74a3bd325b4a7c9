-- with: _lifetime
SELECT CAST(row_number() OVER (ORDER BY units DESC, isbn) AS INTEGER) AS rank, isbn, title, CAST(units AS BIGINT) AS units, net
FROM lifetime ORDER BY units DESC, isbn LIMIT 50
