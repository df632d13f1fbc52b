SELECT coalesce(trim(d.zone, __WS__), '') AS zone, p.status, count(*) AS n_ponds,
       count(DISTINCT (p.customer, p.farm)) AS n_farms
FROM pond_status p LEFT JOIN dim d ON d.customer = p.customer AND d.farm = p.farm
GROUP BY ALL
