SELECT row_no, customer, farm, zone, customer_code, code_source FROM cust_c
