SELECT customer, farm, pond, latest_row_no, status FROM pond_status
