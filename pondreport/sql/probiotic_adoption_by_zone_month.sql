, purchases AS (
    SELECT customer_code, trim(item_description, __WS__) AS item, CAST(ts AS DATE) AS day, date_trunc('month', ts)::DATE AS month, quantity_value
    FROM sales_c
    WHERE starts_with(upper(trim(item_no, __WS__)), 'PRO') AND ts IS NOT NULL AND quantity_value > 0
),
farm_months AS (
    SELECT a.month, a.customer, a.farm, trim(coalesce(any_value(d.zone), ''), __WS__) AS zone, coalesce(any_value(d.customer_code), '') AS code
    FROM as_of_status a LEFT JOIN dim d ON a.customer = d.customer AND a.farm = d.farm
    GROUP BY a.month, a.customer, a.farm
    HAVING bool_or(a.status <> 'Full H')
),
bought AS (SELECT month, customer_code AS code, sum(quantity_value) AS quantity FROM purchases WHERE customer_code <> '' GROUP BY ALL),
zone_quantities AS (
    SELECT c.month, c.zone, sum(b.quantity) AS quantity
    FROM (SELECT DISTINCT month, zone, code FROM farm_months) c JOIN bought b USING (month, code) GROUP BY ALL
)
SELECT f.month, f.zone, count(*) AS n_farms, count(b.code) AS n_buying, coalesce(any_value(q.quantity), 0) AS quantity
FROM farm_months f LEFT JOIN bought b ON b.month = f.month AND b.code = f.code
LEFT JOIN zone_quantities q ON q.month = f.month AND q.zone = f.zone
GROUP BY f.month, f.zone
