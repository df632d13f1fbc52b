SELECT row_no, ts, item_no, item_description, item, customer_code, quantity_value FROM lines
