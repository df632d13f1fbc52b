SELECT t.zone, t.customer, t.farm, r.customer_code,
       (SELECT max(s.ts) FROM sales_c s
        WHERE starts_with(upper(trim(s.item_no, __WS__)), 'PRO') AND s.customer_code = r.customer_code AND r.customer_code <> ''
          AND s.ts < CAST((SELECT data_end FROM bounds) + INTERVAL 1 DAY AS TIMESTAMP)) AS last_probiotic_ts
FROM farm_totals t JOIN running r ON r.customer = t.customer AND r.farm = t.farm
WHERE t.total = 0
