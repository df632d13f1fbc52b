, saved AS (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:[0-5]\d:[0-5]\d')
                     OR regexp_full_match("timestamp", '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d:[0-5]\d')
                   THEN try_strptime("timestamp", ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S']) END AS saved_at
    FROM log_vis
)
SELECT row_no, customer, farm, pond, ts, saved_at, CAST(floor(date_diff('second', ts, saved_at) / 86400.0) AS BIGINT) AS lag_days, technician
FROM saved WHERE ts IS NOT NULL AND saved_at IS NOT NULL AND date_diff('second', ts, saved_at) > 7 * 86400
