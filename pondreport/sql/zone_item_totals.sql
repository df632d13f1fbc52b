SELECT f.zone, f.zone_pos, i.item_pos, i.item,
       CAST(sum(coalesce(q.quantity, 0)) AS DOUBLE) AS quantity,
       count(*) FILTER (WHERE coalesce(q.quantity, 0) <> 0) AS n_buying_farms
FROM reported f
CROSS JOIN items i
LEFT JOIN qty q ON q.customer_code = f.customer_code AND f.customer_code <> '' AND q.item_description = i.item
GROUP BY f.zone, f.zone_pos, i.item_pos, i.item
