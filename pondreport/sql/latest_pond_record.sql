SELECT p.customer, p.farm, p.pond, l.row_no, l.ts, l.doc, l.density, l.abw, l.feed_per_day, l.water_color,
       l.harvest_type, l.harvest_type_2, l.technician, l.remark
FROM pond_status p JOIN log_vis l ON l.row_no = p.latest_row_no
