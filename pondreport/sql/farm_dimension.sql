SELECT customer, farm, zone, customer_code, code_source, first_row_no, n_rows FROM dim
