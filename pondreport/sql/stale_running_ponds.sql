SELECT p.customer, p.farm, p.pond, p.status, p.latest_ts,
       CAST(date_diff('day', CAST(p.latest_ts AS DATE), (SELECT CAST(max(ts) AS DATE) FROM log_vis)) AS BIGINT) AS days_since
FROM pond_status p JOIN farm_sum f ON f.customer = p.customer AND f.farm = p.farm
WHERE p.status <> 'Full H' AND f.is_running
  AND date_diff('day', CAST(p.latest_ts AS DATE), (SELECT CAST(max(ts) AS DATE) FROM log_vis)) > 14
