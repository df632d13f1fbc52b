SELECT min(row_no) AS first_row_no, count(*) AS n_rows, "date", item_no, customer_code, quantity, doc_no
FROM sales_details
GROUP BY "date", "item_no", "item_description", "customer_code", "customer_name", "quantity", "sales_amt", "settle", "doc_no"
HAVING count(*) >= 2
