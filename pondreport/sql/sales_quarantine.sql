SELECT row_no, "date", quantity, item_no, customer_code,
       CASE WHEN ts IS NULL THEN 'bad_date' ELSE 'bad_quantity' END AS reason
FROM sales_c
WHERE ts IS NULL
   OR (trim(quantity, __WS__) <> ''
       AND NOT (regexp_full_match(replace(trim(quantity, __WS__), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                AND try_cast(replace(trim(quantity, __WS__), ',', '') AS DECIMAL(28, 6)) IS NOT NULL))
