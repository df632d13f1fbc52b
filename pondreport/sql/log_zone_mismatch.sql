, z AS (
    SELECT customer, farm, trim(zone, __WS__) AS log_zone, count(*) AS n FROM log_vis GROUP BY 1, 2, 3
), f AS (
    SELECT customer, farm, sum(n) AS n_rows,
           first(log_zone ORDER BY n DESC, log_zone) FILTER (WHERE lower(log_zone) NOT IN ('', 'nan')) AS log_zone,
           count(*) FILTER (WHERE lower(log_zone) NOT IN ('', 'nan')) AS n_log_zones
    FROM z GROUP BY customer, farm
)
SELECT f.customer, f.farm, f.log_zone, coalesce(trim(d.zone, __WS__), '') AS list_zone, CAST(f.n_rows AS BIGINT) AS n_rows, f.n_log_zones
FROM f LEFT JOIN dim d ON d.customer = f.customer AND d.farm = f.farm
WHERE f.log_zone IS NOT NULL AND f.log_zone <> coalesce(trim(d.zone, __WS__), '')
