SELECT t.zone, t.customer, t.farm, CAST(t.total AS DOUBLE) AS total, s.n_ponds - s.n_full AS open_ponds,
       CAST(t.total AS DOUBLE) / (s.n_ponds - s.n_full) AS quantity_per_open_pond
FROM farm_totals t JOIN farm_sum s ON s.customer = t.customer AND s.farm = t.farm
