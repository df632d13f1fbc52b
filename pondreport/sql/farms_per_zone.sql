SELECT zone, zone_pos, count(*) AS n_farms FROM farm_totals GROUP BY zone, zone_pos
