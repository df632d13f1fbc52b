SELECT zone, zone_pos, count(*) AS n_farms, CAST(sum(total) AS DOUBLE) AS sum_total,
       count(*) FILTER (WHERE total = 0) AS n_zero
FROM farm_totals GROUP BY zone, zone_pos
