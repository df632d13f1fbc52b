SELECT s.row_no, s."date", s.item_no, s.item_description, s.customer_code,
       coalesce(r.customer_name, '') AS customer_name, s.quantity, coalesce(r.sales_amt, '') AS sales_amt,
       coalesce(r.settle, '') AS settle, coalesce(r.doc_no, '') AS doc_no, s.quantity_value, s.ts
FROM sales_c s JOIN sales_details r ON r.row_no = s.row_no
