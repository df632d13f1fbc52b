, coded AS (SELECT customer, farm, customer_code FROM dim WHERE customer_code <> ''),
split AS (
    SELECT f.customer, f.farm, trim(l.item_description, __WS__) AS item, f.customer_code, l.row_no, l.quantity_value,
           (SELECT count(DISTINCT pond) FROM log_vis v WHERE v.customer = f.customer AND v.farm = f.farm
              AND date_trunc('month', v.ts) = date_trunc('month', l.ts)) AS ponds
    FROM sales_c l JOIN coded f ON l.customer_code = f.customer_code
    WHERE starts_with(upper(trim(l.item_no, __WS__)), 'PRO') AND l.ts IS NOT NULL
),
shares AS (
    SELECT *, sum(ponds) OVER (PARTITION BY row_no) AS all_ponds, count(*) OVER (PARTITION BY row_no) AS n_farms FROM split
)
SELECT customer, farm, item, customer_code,
       sum(CAST(quantity_value AS DOUBLE) * CASE WHEN all_ponds = 0 THEN 1.0 / n_farms ELSE ponds / all_ponds END) AS quantity,
       CAST(sum(quantity_value) AS DECIMAL(38, 6)) AS code_quantity
FROM shares GROUP BY customer, farm, item, customer_code
