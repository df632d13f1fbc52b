, r AS (
    SELECT technician, ts,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:[0-5]\d:[0-5]\d')
                  OR regexp_full_match("timestamp", '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d:[0-5]\d')
                THEN try_strptime("timestamp", ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S']) END AS saved_at
    FROM log_vis
), l AS (
    SELECT technician, date_diff('second', ts, saved_at) AS secs FROM r WHERE ts IS NOT NULL AND saved_at IS NOT NULL
)
SELECT technician, count(*) AS n_rows, count(*) FILTER (WHERE secs / 86400.0 > 7) AS n_late,
       max(secs / 86400.0) AS max_lag_days, avg(secs / 86400.0) AS mean_lag_days, count(*) FILTER (WHERE secs < 0) AS n_negative
FROM l GROUP BY technician
