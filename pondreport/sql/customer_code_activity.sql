SELECT s.customer_code, count(*) AS n_lines,
       count(*) FILTER (WHERE starts_with(upper(trim(item_no, __WS__)), 'PRO')) AS n_probiotic_lines,
       CAST(coalesce(sum(quantity_value) FILTER (WHERE starts_with(upper(trim(item_no, __WS__)), 'PRO')), 0) AS DECIMAL(38, 6)) AS probiotic_quantity,
       CAST(min(ts) AS DATE) AS first_date, CAST(max(ts) AS DATE) AS last_date,
       (SELECT count(*) FROM dim d WHERE d.customer_code = s.customer_code AND d.customer_code <> '') AS n_farms
FROM sales_c s GROUP BY s.customer_code
