SELECT customer_code, item_description, CAST(quantity AS DECIMAL(38, 6)) AS quantity, n_lines FROM qty
