-- with: _launch
SELECT * FROM launch_sales
