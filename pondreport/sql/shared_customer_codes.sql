SELECT customer_code, count(*) AS n_farms, count(DISTINCT customer) AS n_customers, count(DISTINCT report_zone) AS n_zones
FROM running WHERE customer_code <> '' GROUP BY customer_code HAVING count(*) >= 2
