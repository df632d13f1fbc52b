, k AS (
    SELECT customer, farm, lower(trim(customer, __WS__)) AS norm_customer, lower(trim(farm, __WS__)) AS norm_farm, count(*) AS n_rows
    FROM log_vis GROUP BY customer, farm
)
SELECT k.customer, k.farm, k.norm_customer, k.norm_farm,
       count(*) OVER (PARTITION BY k.norm_customer, k.norm_farm) AS n_variants, k.n_rows,
       EXISTS (SELECT 1 FROM dim d WHERE d.customer = k.customer AND d.farm = k.farm) AS listed
FROM k
QUALIFY count(*) OVER (PARTITION BY k.norm_customer, k.norm_farm) > 1
