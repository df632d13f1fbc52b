SELECT month, count(*) AS n_ponds,
       count(*) FILTER (WHERE status = 'Full H') AS n_full,
       count(*) FILTER (WHERE status = 'Partial H') AS n_partial,
       count(*) FILTER (WHERE status = 'Running') AS n_running_ponds,
       (SELECT count(*) FROM (
            SELECT 1 FROM as_of_status a2 WHERE a2.month = m.month GROUP BY a2.customer, a2.farm
            HAVING count(*) FILTER (WHERE a2.status = 'Full H') < count(*))) AS n_running_farms
FROM as_of_status m GROUP BY month
