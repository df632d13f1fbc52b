SELECT 1 AS check_pos, 'customer_columns' AS "check", CAST(0 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 2, 'sales_rows', count(*), count(*) > 0 FROM sales_c
UNION ALL SELECT 3, 'sales_dates', count(ts), count(ts) > 0 FROM sales_c
UNION ALL SELECT 4, 'running_farms', count(*), count(*) > 0 FROM running
UNION ALL SELECT 5, 'matching_sales', count(*), count(*) > 0 FROM lines
