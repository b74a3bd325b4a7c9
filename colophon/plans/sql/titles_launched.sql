-- with: _lifecycle
SELECT isbn, min(title) AS title, min(launch_month) AS launch_month FROM lifecycle
WHERE NOT digital AND year(launch_month) = 2023 GROUP BY isbn
