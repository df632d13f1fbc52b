SELECT customer, farm, zone, report_zone, customer_code, listed FROM running
