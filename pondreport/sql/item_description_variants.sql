, p AS (
    SELECT item_description, lower(trim(item_description, __WS__)) AS norm_item,
           count(DISTINCT upper(trim(item_no, __WS__))) AS n_item_nos, count(*) AS n_lines
    FROM sales_c WHERE starts_with(upper(trim(item_no, __WS__)), 'PRO') GROUP BY item_description
)
SELECT item_description, norm_item, count(*) OVER (PARTITION BY norm_item) AS n_variants, n_item_nos, n_lines
FROM p
QUALIFY count(*) OVER (PARTITION BY norm_item) > 1 OR n_item_nos > 1
