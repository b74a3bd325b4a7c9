-- with: _ledger
, p AS (SELECT isbn, CAST(date_trunc('month', d) AS DATE) AS period, arg_max(total, d) AS closing, sum(cogs) AS cogs
        FROM cal_ledger GROUP BY 1, 2),
panel AS (SELECT isbn, period, cogs FROM (SELECT *, min(CASE WHEN closing <> 0 THEN period END) OVER (PARTITION BY isbn) AS fs FROM p)
          WHERE period >= fs),
sm AS (SELECT trim(isbn) AS isbn, CAST(date_trunc('month', issue_date) AS DATE) AS month, sum(gross) AS gross, sum(net) AS net,
              sum(units) AS units FROM inv WHERE trim(title) <> 'Freight' AND trim(isbn) > '9' AND trim(isbn) < 'A' GROUP BY 1, 2),
sp AS (SELECT isbn, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sm GROUP BY isbn),
filled AS (SELECT sp.isbn, sp.month, CAST(coalesce(gross, 0) AS DECIMAL(18,2)) AS gross, CAST(coalesce(net, 0) AS DECIMAL(18,2)) AS net,
             coalesce(units, 0) AS units, panel.cogs
      FROM sp LEFT JOIN sm ON sm.isbn = sp.isbn AND sm.month = sp.month
      LEFT JOIN panel ON panel.isbn = sp.isbn AND panel.period = sp.month)
SELECT isbn, month, gross, net, CAST(units AS BIGINT) AS units,
       CASE WHEN gross = 0 THEN NULL ELSE 1 - CAST(net AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount,
       0.10 * CAST(gross AS DOUBLE) AS royalty, 0.0228 * CAST(net AS DOUBLE) AS tax, cogs,
       CAST(net AS DOUBLE) - 0.10 * CAST(gross AS DOUBLE) - 0.0228 * CAST(net AS DOUBLE) - cogs AS margin
FROM filled
