SELECT customer, farm, pond, CAST(cycle_no AS INTEGER) AS cycle_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
       arg_max(ends, (ts, row_no)) AS ended_full, bool_or(partial) AS has_partial
FROM (
    SELECT *, 1 + coalesce(sum(CASE WHEN ends THEN 1 ELSE 0 END) OVER (
                  PARTITION BY customer, farm, pond ORDER BY ts, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cycle_no
    FROM (SELECT *, effective_type LIKE '%full%' AS ends FROM log_vis WHERE ts IS NOT NULL)
) GROUP BY customer, farm, pond, cycle_no
