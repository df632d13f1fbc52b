SELECT item_pos, item,
       CASE WHEN item = '' OR lower(item) IN ('customer name', 'farm name with code', 'total')
            THEN item || '_' || CAST(item_pos AS VARCHAR) ELSE item END AS label,
       first_row_no
FROM items
