SELECT customer, farm, pond, row_no, ts, prev_status, status FROM (
    SELECT *, coalesce(lag(status) OVER (PARTITION BY customer, farm, pond ORDER BY ts, row_no), '') AS prev_status
    FROM (
        SELECT d.customer, d.farm, d.pond, d.row_no, d.ts,
               CASE WHEN d.effective_type LIKE '%full%' THEN 'Full H'
                    WHEN d.effective_type LIKE '%partial%'
                         OR EXISTS (SELECT 1 FROM log_vis u WHERE u.customer = d.customer AND u.farm = d.farm AND u.pond = d.pond
                                    AND u.partial AND (u.ts IS NULL OR (u.ts, u.row_no) <= (d.ts, d.row_no)))
                    THEN 'Partial H' ELSE 'Running' END AS status
        FROM log_vis d WHERE d.ts IS NOT NULL
    )
) WHERE status <> prev_status
