, purchases AS (
    SELECT customer_code, trim(item_description, __WS__) AS item, CAST(ts AS DATE) AS day, date_trunc('month', ts)::DATE AS month, quantity_value
    FROM sales_c
    WHERE starts_with(upper(trim(item_no, __WS__)), 'PRO') AND ts IS NOT NULL AND quantity_value > 0
),
observations AS (
    SELECT l.row_no, d.customer_code, CAST(l.ts AS DATE) AS obs_date
    FROM log_vis l JOIN dim d ON l.customer = d.customer AND l.farm = d.farm
    WHERE l.ts IS NOT NULL AND d.customer_code <> ''
),
dates AS (SELECT DISTINCT customer_code, obs_date FROM observations),
seen AS (
    SELECT o.customer_code, o.obs_date, max(p.day) AS last_purchase,
           coalesce(sum(p.quantity_value) FILTER (WHERE p.day > o.obs_date - 30), 0) AS quantity_30d,
           count(DISTINCT p.item) FILTER (WHERE p.day > o.obs_date - 30) AS n_items_30d
    FROM dates o LEFT JOIN purchases p ON p.customer_code = o.customer_code AND p.day <= o.obs_date
    GROUP BY o.customer_code, o.obs_date
)
SELECT row_no, customer_code, obs_date, last_purchase, date_diff('day', last_purchase, obs_date) AS days_since, quantity_30d, n_items_30d
FROM observations JOIN seen USING (customer_code, obs_date)
