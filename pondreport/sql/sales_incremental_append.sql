SELECT row_no, ts, item_no, item_description, customer_code, quantity_value FROM sales_c
