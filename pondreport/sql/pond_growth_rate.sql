, pts AS (
    SELECT customer, farm, pond,
           CASE WHEN regexp_full_match(trim(doc, __WS__), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(doc, __WS__) AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(trim(abw, __WS__), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(abw, __WS__) AS DOUBLE) END AS y
    FROM log_vis
)
SELECT customer, farm, pond, count(*) AS n_points, avg(y) AS mean_abw,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope
FROM pts WHERE x IS NOT NULL AND y IS NOT NULL AND y > 0
GROUP BY customer, farm, pond
