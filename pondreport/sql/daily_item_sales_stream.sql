SELECT CAST(ts AS DATE) AS day, trim(item_description, __WS__) AS item, CAST(sum(quantity_value) AS DECIMAL(38, 6)) AS quantity,
       count(*) AS n_lines, count(DISTINCT customer_code) AS n_codes
FROM sales_c WHERE starts_with(upper(trim(item_no, __WS__)), 'PRO') AND ts IS NOT NULL
GROUP BY 1, 2
