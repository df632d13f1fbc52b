, halves AS (
    SELECT data_start,
           data_start + CAST(floor(date_diff('day', data_start, data_end) / 2) AS INTEGER) AS mid,
           data_end
    FROM bounds
), per_code AS (
    SELECT s.customer_code,
           sum(s.quantity_value) FILTER (WHERE s.ts >= CAST(h.data_start AS TIMESTAMP) AND s.ts <= CAST(h.mid AS TIMESTAMP)) AS qa,
           sum(s.quantity_value) FILTER (WHERE s.ts >= CAST(h.mid + 1 AS TIMESTAMP) AND s.ts <= CAST(h.data_end AS TIMESTAMP)) AS qb
    FROM sales_c s, halves h
    WHERE starts_with(upper(trim(s.item_no, __WS__)), 'PRO') AND s.customer_code <> ''
      AND s.item_description = trim(s.item_description, __WS__)
    GROUP BY s.customer_code
)
SELECT f.zone, f.customer, f.farm,
       CAST(coalesce(p.qa, 0) AS DOUBLE) AS total_a, CAST(coalesce(p.qb, 0) AS DOUBLE) AS total_b,
       CAST(coalesce(p.qb, 0) - coalesce(p.qa, 0) AS DOUBLE) AS change
FROM reported f LEFT JOIN per_code p ON p.customer_code = f.customer_code AND f.customer_code <> ''
