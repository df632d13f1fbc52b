SELECT d.customer, d.farm, CAST(date_trunc('month', s.ts) AS DATE) AS month,
       CAST(sum(s.quantity_value) AS DECIMAL(38, 6)) AS quantity, count(*) AS n_lines,
       count(DISTINCT trim(s.item_description, __WS__)) AS n_items
FROM dim d JOIN sales_c s ON s.customer_code = d.customer_code
WHERE d.customer_code <> '' AND s.ts IS NOT NULL AND starts_with(upper(trim(s.item_no, __WS__)), 'PRO')
GROUP BY ALL
