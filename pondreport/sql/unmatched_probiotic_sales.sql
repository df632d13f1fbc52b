SELECT l.customer_code,
       CASE WHEN l.customer_code = '' THEN 'blank_code'
            WHEN EXISTS (SELECT 1 FROM dim d WHERE d.customer_code = l.customer_code) THEN 'farm_not_running'
            ELSE 'unknown_code' END AS reason,
       count(*) AS n_lines, CAST(sum(l.quantity_value) AS DECIMAL(38, 6)) AS quantity
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM running r WHERE r.customer_code = l.customer_code AND r.customer_code <> '')
GROUP BY l.customer_code
