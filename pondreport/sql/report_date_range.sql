SELECT data_start, data_end, data_start AS start_date, data_end AS end_date FROM bounds
