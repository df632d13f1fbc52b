, purchases AS (
    SELECT customer_code, trim(item_description, __WS__) AS item, CAST(ts AS DATE) AS day, date_trunc('month', ts)::DATE AS month, quantity_value
    FROM sales_c
    WHERE starts_with(upper(trim(item_no, __WS__)), 'PRO') AND ts IS NOT NULL AND quantity_value > 0
),
baskets AS (SELECT DISTINCT customer_code, month, item FROM purchases WHERE trim(customer_code, __WS__) <> ''),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_code, month FROM baskets)),
item_counts AS (SELECT item, count(*) AS n FROM baskets GROUP BY item),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_both
    FROM baskets a JOIN baskets b ON a.customer_code = b.customer_code AND a.month = b.month AND a.item <> b.item
    GROUP BY a.item, b.item
)
SELECT item_a, item_b, n_both, a.n AS n_a, b.n AS n_b, n_both / a.n AS confidence, n_both * total.n / (a.n * b.n) AS lift
FROM pairs JOIN item_counts a ON a.item = item_a JOIN item_counts b ON b.item = item_b, total
