, pc AS (
    SELECT customer_code, count(*) AS n_lines, CAST(sum(quantity_value) AS DECIMAL(38, 6)) AS quantity
    FROM sales_c WHERE starts_with(upper(trim(item_no, __WS__)), 'PRO') AND customer_code <> ''
    GROUP BY customer_code
), listed AS (
    SELECT DISTINCT customer_code AS listed_code FROM dim WHERE customer_code <> ''
), pairs AS (
    SELECT p.customer_code, l.listed_code, p.n_lines, p.quantity
    FROM pc p JOIN listed l
      ON (CASE WHEN regexp_full_match(upper(trim(p.customer_code, __WS__)), '\d{1,6}') THEN 'C' || lpad(upper(trim(p.customer_code, __WS__)), 6, '0')
               ELSE upper(trim(p.customer_code, __WS__)) END)
       = (CASE WHEN regexp_full_match(upper(trim(l.listed_code, __WS__)), '\d{1,6}') THEN 'C' || lpad(upper(trim(l.listed_code, __WS__)), 6, '0')
               ELSE upper(trim(l.listed_code, __WS__)) END)
    WHERE p.customer_code NOT IN (SELECT listed_code FROM listed)
)
SELECT customer_code, listed_code AS candidate_code, count(*) OVER (PARTITION BY customer_code) AS n_candidates, n_lines, quantity
FROM pairs
