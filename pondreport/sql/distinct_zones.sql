SELECT z.zone_pos, z.zone, count(*) AS n_farms
FROM zones z JOIN running r ON r.report_zone = z.zone
GROUP BY z.zone_pos, z.zone
