SELECT row_no, customer, farm, pond, "date", ts, harvest_type, harvest_type_2 FROM log_vis
