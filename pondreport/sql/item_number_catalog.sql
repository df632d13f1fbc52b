SELECT item_key, starts_with(item_key, 'PRO') AS is_probiotic, CAST(sum(n) AS BIGINT) AS n_lines,
       count(*) AS n_descriptions,
       first(item_description ORDER BY n DESC, item_description) AS main_description,
       CAST(min(lo) AS DATE) AS first_date, CAST(max(hi) AS DATE) AS last_date,
       CAST(sum(q) AS DECIMAL(38, 6)) AS quantity
FROM (
    SELECT upper(trim(item_no, __WS__)) AS item_key, item_description, count(*) AS n, min(ts) AS lo, max(ts) AS hi,
           sum(quantity_value) AS q
    FROM sales_c GROUP BY 1, 2
) GROUP BY item_key
