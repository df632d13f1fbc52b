, entries AS (
    SELECT coalesce(customer_name, '') AS customer, coalesce(farm_name_with_code, '') AS farm, row_no,
           trim(coalesce(zone, ''), __WS__) AS zone, trim(coalesce(customer_code, ''), __WS__) AS customer_code,
           CASE WHEN regexp_full_match(valid_from, '\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:[0-5]\d:[0-5]\d)?')
                  OR regexp_full_match(valid_from, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:[0-5]\d:[0-5]\d)?')
                THEN CAST(try_strptime(valid_from, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y']) AS DATE) END AS day
    FROM customer_changes
),
held AS (
    SELECT l.row_no AS line, l.quantity_value, CAST(l.ts AS DATE) AS day, l.customer_code AS code, e.customer, e.farm,
           arg_max(e.zone, (e.day, e.row_no)) AS zone, arg_max(e.customer_code, (e.day, e.row_no)) AS customer_code
    FROM sales_c l JOIN entries e ON e.day <= CAST(l.ts AS DATE)
    WHERE starts_with(upper(trim(l.item_no, __WS__)), 'PRO')
    GROUP BY ALL
)
SELECT customer, farm, zone, customer_code, CAST(sum(quantity_value) AS DECIMAL(38, 6)) AS quantity, count(*) AS n_lines,
       min(day) AS first_date, max(day) AS last_date
FROM held WHERE customer_code = code AND lower(code) NOT IN ('', 'nan')
GROUP BY customer, farm, zone, customer_code
