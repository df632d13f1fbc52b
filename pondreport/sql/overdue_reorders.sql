, purchases AS (
    SELECT customer_code, trim(item_description, __WS__) AS item, CAST(ts AS DATE) AS day, date_trunc('month', ts)::DATE AS month, quantity_value
    FROM sales_c
    WHERE starts_with(upper(trim(item_no, __WS__)), 'PRO') AND ts IS NOT NULL AND quantity_value > 0
),
days AS (SELECT DISTINCT customer_code, item, day FROM purchases),
gaps AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY customer_code, item ORDER BY day), day) AS gap FROM days),
series AS (
    SELECT customer_code, item, count(*) AS n_days, max(day) AS last_date, CAST(median(gap) AS DOUBLE) AS usual_gap,
           date_diff('day', max(day), (SELECT data_end FROM bounds)) AS days_since
    FROM gaps GROUP BY customer_code, item
)
SELECT s.*, (SELECT count(*) FROM running r WHERE r.customer_code = s.customer_code) AS n_farms
FROM series s
WHERE n_days >= 4 AND days_since > 2 * usual_gap AND customer_code <> ''
  AND customer_code IN (SELECT customer_code FROM running)
