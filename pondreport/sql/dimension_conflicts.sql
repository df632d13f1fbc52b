SELECT customer, farm, count(*) AS n_rows, count(DISTINCT zone) AS n_zones, count(DISTINCT customer_code) AS n_codes,
       arg_min(zone, row_no) AS first_zone, arg_min(customer_code, row_no) AS first_code
FROM cust_c GROUP BY customer, farm
HAVING count(*) >= 2 AND (count(DISTINCT zone) > 1 OR count(DISTINCT customer_code) > 1)
