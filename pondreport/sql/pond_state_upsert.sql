SELECT customer, farm, pond, latest_row_no, latest_ts, has_partial, status FROM pond_status
