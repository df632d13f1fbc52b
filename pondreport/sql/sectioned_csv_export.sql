, cells AS (
    SELECT f.zone, f.zone_pos, f.customer, f.farm, i.item_pos,
           coalesce((SELECT q.quantity FROM qty q WHERE q.customer_code = f.customer_code AND f.customer_code <> ''
                     AND q.item_description = i.item), 0) AS quantity
    FROM reported f CROSS JOIN items i
), farm_lines AS (
    SELECT c.zone_pos, c.customer, c.farm,
           CASE WHEN regexp_matches(c.customer, '[,"\r\n]') THEN '"' || replace(c.customer, '"', '""') || '"' ELSE c.customer END || ',' ||
           CASE WHEN regexp_matches(c.farm, '[,"\r\n]') THEN '"' || replace(c.farm, '"', '""') || '"' ELSE c.farm END || ',' ||
           string_agg(rtrim(rtrim(CAST(CAST(c.quantity AS DECIMAL(38, 6)) AS VARCHAR), '0'), '.'), ',' ORDER BY c.item_pos) || ',' ||
           rtrim(rtrim(CAST(CAST(sum(c.quantity) AS DECIMAL(38, 6)) AS VARCHAR), '0'), '.') AS line
    FROM cells c GROUP BY c.zone_pos, c.customer, c.farm
), header AS (
    SELECT 'Customer Name,Farm Name with Code,' ||
           string_agg(CASE WHEN regexp_matches(label, '[,"\r\n]') THEN '"' || replace(label, '"', '""') || '"' ELSE label END, ',' ORDER BY item_pos)
           || ',Total' AS line
    FROM (SELECT item_pos, CASE WHEN item = '' OR lower(item) IN ('customer name', 'farm name with code', 'total')
                               THEN item || '_' || CAST(item_pos AS VARCHAR) ELSE item END AS label FROM items)
), zone_names AS (
    SELECT DISTINCT zone, zone_pos FROM farm_totals
), all_lines AS (
    SELECT 0 AS section, 0 AS kind, '' AS customer, '' AS farm,
           'Selected Date Range,' || CAST(data_start AS VARCHAR) || ' to ' || CAST(data_end AS VARCHAR) AS line
    FROM bounds WHERE EXISTS (SELECT 1 FROM farm_totals)
    UNION ALL SELECT 0, 1, '', '', '' WHERE EXISTS (SELECT 1 FROM farm_totals)
    UNION ALL SELECT zone_pos, 0, '', '', CASE WHEN regexp_matches(zone, '[,"\r\n]') THEN '"' || replace(zone, '"', '""') || '"' ELSE zone END FROM zone_names
    UNION ALL SELECT z.zone_pos, 1, '', '', h.line FROM zone_names z, header h
    UNION ALL SELECT zone_pos, 2, customer, farm, line FROM farm_lines WHERE zone_pos IN (SELECT zone_pos FROM zone_names)
    UNION ALL SELECT zone_pos, 3, '', '', '' FROM zone_names
)
SELECT CAST(row_number() OVER (ORDER BY section, kind, customer, farm) AS BIGINT) AS line_no, line FROM all_lines
