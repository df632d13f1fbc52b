, open_lines AS (
    SELECT trim(customer_code, __WS__) AS code, lower(trim(settle, __WS__)) = 'partial' AS partial,
           date_diff('day', CAST(ts AS DATE), (SELECT data_end FROM bounds)) AS age,
           CASE WHEN regexp_full_match(replace(trim(sales_amt, __WS__), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN coalesce(try_cast(replace(trim(sales_amt, __WS__), ',', '') AS DECIMAL(28, 6)), 0) ELSE 0 END::DECIMAL(28, 6) AS amount
    FROM sales_c WHERE lower(trim(settle, __WS__)) <> 'yes'
)
SELECT code AS customer_code, count(*) AS n_open,
       coalesce(sum(amount) FILTER (WHERE age <= 30), 0) AS amount_0_30,
       coalesce(sum(amount) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS amount_31_60,
       coalesce(sum(amount) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS amount_61_90,
       coalesce(sum(amount) FILTER (WHERE age > 90), 0) AS amount_over_90,
       coalesce(sum(amount) FILTER (WHERE age IS NULL), 0) AS amount_undated,
       coalesce(sum(amount) FILTER (WHERE partial), 0) AS amount_partial
FROM open_lines GROUP BY code
