SELECT f.zone, f.zone_pos, f.customer, f.farm, i.item_pos, i.item,
       CAST(coalesce((SELECT q.quantity FROM qty q
                      WHERE q.customer_code = f.customer_code AND f.customer_code <> ''
                        AND q.item_description = i.item), 0) AS DOUBLE) AS quantity,
       CAST(t.total AS DOUBLE) AS total
FROM reported f
CROSS JOIN items i
JOIN farm_totals t ON t.customer = f.customer AND t.farm = f.farm
