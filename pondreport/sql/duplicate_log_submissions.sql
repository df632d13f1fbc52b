SELECT min(row_no) AS first_row_no, count(*) AS n_rows, customer, farm, pond, "date"
FROM pond_log
GROUP BY "timestamp", "customer", "farm", "zone", "area", "pond", "date", "species_culture", "cycle_type", "doc", "density", "feed_per_day", "abw", "expect_harvest_kg", "survival_qty", "issues", "water_color", "grade", "remark", "technician", "harvest_date", "harvest_type", "harvest_kg", "harvest_abw", "harvest_date_2", "harvest_type_2", "harvest_kg_2", "deleted", "harvest_status", "app_version"
HAVING count(*) >= 2
