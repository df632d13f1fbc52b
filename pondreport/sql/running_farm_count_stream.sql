SELECT trim(coalesce(d.zone, ''), __WS__) AS report_zone, count(*) FILTER (WHERE f.is_running) AS n_running, count(*) AS n_farms
FROM farm_sum f LEFT JOIN dim d ON d.customer = f.customer AND d.farm = f.farm
GROUP BY 1 HAVING count(*) FILTER (WHERE f.is_running) > 0
