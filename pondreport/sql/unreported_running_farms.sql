SELECT customer, farm, zone, CASE WHEN listed THEN 'blank_zone' ELSE 'not_listed' END AS reason
FROM running
WHERE lower(report_zone) IN ('', 'nan') AND EXISTS (SELECT 1 FROM zones)
