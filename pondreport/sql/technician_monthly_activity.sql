SELECT technician, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_rows,
       count(DISTINCT (customer, farm, pond)) AS n_ponds, count(DISTINCT (customer, farm)) AS n_farms,
       count(*) FILTER (WHERE trim(harvest_type, __WS__) <> '' OR trim(harvest_type_2, __WS__) <> '') AS n_harvest_rows
FROM log_vis WHERE ts IS NOT NULL GROUP BY ALL
