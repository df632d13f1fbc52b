-- Conformed views of the three sheets in DuckDB, shared by the reference queries.
-- The white-space placeholder is replaced by the characters Python strips.
WITH RECURSIVE
log_all AS (
    SELECT row_no,
           coalesce(nullif(customer, 'nan'), '') AS customer,
           coalesce(nullif(farm, 'nan'), '') AS farm,
           coalesce(nullif(pond, 'nan'), '') AS pond,
           coalesce(nullif(zone, 'nan'), '') AS zone,
           coalesce(nullif("date", 'nan'), '') AS "date",
           coalesce(nullif("timestamp", 'nan'), '') AS "timestamp",
           coalesce(nullif(harvest_type, 'nan'), '') AS harvest_type,
           coalesce(nullif(harvest_type_2, 'nan'), '') AS harvest_type_2,
           coalesce(nullif(technician, 'nan'), '') AS technician,
           coalesce(nullif(doc, 'nan'), '') AS doc,
           coalesce(nullif(density, 'nan'), '') AS density,
           coalesce(nullif(abw, 'nan'), '') AS abw,
           coalesce(nullif(feed_per_day, 'nan'), '') AS feed_per_day,
           coalesce(nullif(water_color, 'nan'), '') AS water_color,
           coalesce(nullif(remark, 'nan'), '') AS remark,
           coalesce(nullif(issues, 'nan'), '') AS issues,
           coalesce(nullif(species_culture, 'nan'), '') AS species_culture,
           coalesce(nullif(harvest_date, 'nan'), '') AS harvest_date,
           coalesce(nullif(harvest_kg, 'nan'), '') AS harvest_kg,
           coalesce(nullif(harvest_date_2, 'nan'), '') AS harvest_date_2,
           coalesce(nullif(harvest_kg_2, 'nan'), '') AS harvest_kg_2,
           coalesce(nullif(deleted, 'nan'), '') AS deleted,
           coalesce(nullif(harvest_status, 'nan'), '') AS harvest_status
    FROM pond_log
),
log_vis AS (
    SELECT *,
           CASE WHEN regexp_full_match("date", '\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:[0-5]\d:[0-5]\d)?')
                  OR regexp_full_match("date", '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:[0-5]\d:[0-5]\d)?')
                THEN try_strptime("date", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y']) END AS ts,
           lower(coalesce(nullif(trim(harvest_type_2, __WS__), ''), trim(harvest_type, __WS__))) AS effective_type,
           (lower(harvest_type) LIKE '%partial%' OR lower(harvest_type_2) LIKE '%partial%') AS partial
    FROM log_all
    WHERE lower(trim(deleted, __WS__)) NOT IN ('yes', 'true', '1')
      AND upper(trim(harvest_status, __WS__)) <> 'H'
),
sales_c AS (
    SELECT row_no,
           coalesce("date", '') AS "date",
           coalesce(item_no, '') AS item_no,
           coalesce(item_description, '') AS item_description,
           coalesce(customer_code, '') AS customer_code,
           coalesce(quantity, '') AS quantity,
           coalesce(sales_amt, '') AS sales_amt,
           coalesce(settle, '') AS settle,
           CASE WHEN regexp_full_match(replace(trim(coalesce(quantity, ''), __WS__), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN coalesce(try_cast(replace(trim(quantity, __WS__), ',', '') AS DECIMAL(28, 6)), 0)
                ELSE 0 END::DECIMAL(28, 6) AS quantity_value,
           CASE WHEN regexp_full_match(coalesce("date", ''), '\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:[0-5]\d:[0-5]\d)?')
                  OR regexp_full_match(coalesce("date", ''), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:[0-5]\d:[0-5]\d)?')
                THEN try_strptime("date", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y']) END AS ts
    FROM sales_details
),
cust_ids AS (
    SELECT *, CASE WHEN customer_id IS NULL OR isnan(customer_id) THEN ''
                   WHEN customer_id = floor(customer_id) THEN CAST(CAST(customer_id AS HUGEINT) AS VARCHAR)
                   ELSE CAST(customer_id AS VARCHAR) END AS customer_id_text
    FROM customer_list
),
cust_c AS (
    SELECT row_no,
           coalesce(customer_name, '') AS customer,
           coalesce(farm_name_with_code, '') AS farm,
           coalesce(zone, '') AS zone,
           CASE
               WHEN lower(trim(coalesce(customer_code, ''), __WS__)) NOT IN ('', 'nan') THEN trim(customer_code, __WS__)
               WHEN lower(trim(customer_id_text, __WS__)) NOT IN ('', 'nan') THEN trim(customer_id_text, __WS__)
               WHEN lower(trim(coalesce(customer_code_with_code, ''), __WS__)) NOT IN ('', 'nan') THEN trim(customer_code_with_code, __WS__)
               ELSE '' END AS customer_code,
           CASE
               WHEN lower(trim(coalesce(customer_code, ''), __WS__)) NOT IN ('', 'nan') THEN 'customer_code'
               WHEN lower(trim(customer_id_text, __WS__)) NOT IN ('', 'nan') THEN 'customer_id'
               WHEN lower(trim(coalesce(customer_code_with_code, ''), __WS__)) NOT IN ('', 'nan') THEN 'customer_code_with_code'
               ELSE '' END AS code_source
    FROM cust_ids
),
dim AS (
    SELECT customer, farm,
           arg_min(zone, row_no) AS zone,
           arg_min(customer_code, row_no) AS customer_code,
           arg_min(code_source, row_no) AS code_source,
           min(row_no) AS first_row_no,
           count(*) AS n_rows
    FROM cust_c GROUP BY customer, farm
),
pond_state AS (
    SELECT customer, farm, pond,
           arg_max(row_no, (ts, row_no)) FILTER (WHERE ts IS NOT NULL) AS latest_row_no,
           max(ts) AS latest_ts,
           arg_max(effective_type, (ts, row_no)) FILTER (WHERE ts IS NOT NULL) AS effective_type,
           bool_or(partial) AS has_partial
    FROM log_vis GROUP BY customer, farm, pond
    HAVING count(ts) > 0
),
pond_status AS (
    SELECT *,
           CASE WHEN effective_type LIKE '%full%' THEN 'Full H'
                WHEN effective_type LIKE '%partial%' OR has_partial THEN 'Partial H'
                ELSE 'Running' END AS status
    FROM pond_state
),
farm_sum AS (
    SELECT customer, farm,
           count(*) AS n_ponds,
           count(*) FILTER (WHERE status = 'Full H') AS n_full,
           count(*) FILTER (WHERE status = 'Partial H') AS n_partial,
           count(*) FILTER (WHERE status = 'Running') AS n_running,
           count(*) FILTER (WHERE status = 'Full H') < count(*) AS is_running
    FROM pond_status GROUP BY customer, farm
),
running AS (
    SELECT f.customer, f.farm,
           coalesce(d.zone, '') AS zone,
           trim(coalesce(d.zone, ''), __WS__) AS report_zone,
           coalesce(d.customer_code, '') AS customer_code,
           d.customer IS NOT NULL AS listed
    FROM farm_sum f LEFT JOIN dim d ON f.customer = d.customer AND f.farm = d.farm
    WHERE f.is_running
),
bounds AS (
    SELECT CAST(min(ts) AS DATE) AS data_start, CAST(max(ts) AS DATE) AS data_end FROM sales_c
),
lines AS (
    SELECT s.*, trim(s.item_description, __WS__) AS item
    FROM sales_c s, bounds b
    WHERE starts_with(upper(trim(s.item_no, __WS__)), 'PRO')
      AND s.ts >= CAST(b.data_start AS TIMESTAMP) AND s.ts <= CAST(b.data_end AS TIMESTAMP)
),
items AS (
    SELECT item, min(row_no) AS first_row_no, CAST(row_number() OVER (ORDER BY min(row_no)) AS INTEGER) AS item_pos
    FROM lines GROUP BY item
),
zones AS (
    SELECT report_zone AS zone, CAST(row_number() OVER (ORDER BY report_zone COLLATE "binary") AS INTEGER) AS zone_pos
    FROM (SELECT DISTINCT report_zone FROM running WHERE lower(report_zone) NOT IN ('', 'nan'))
),
reported AS (
    SELECT z.zone, z.zone_pos, r.customer, r.farm, r.customer_code
    FROM running r JOIN zones z ON r.report_zone = z.zone
    UNION ALL
    SELECT 'All Farms', 1, r.customer, r.farm, r.customer_code
    FROM running r WHERE NOT EXISTS (SELECT 1 FROM zones)
),
qty AS (
    SELECT customer_code, item_description, sum(quantity_value) AS quantity, count(*) AS n_lines
    FROM lines GROUP BY customer_code, item_description
),
farm_totals AS (
    SELECT f.zone, f.zone_pos, f.customer, f.farm,
           coalesce((SELECT sum(q.quantity) FROM qty q
                     WHERE q.customer_code = f.customer_code AND f.customer_code <> ''
                       AND q.item_description IN (SELECT item FROM items)), 0) AS total
    FROM reported f WHERE EXISTS (SELECT 1 FROM items)
),
months AS (
    SELECT CAST(m AS DATE) AS month
    FROM (SELECT range AS m FROM range((SELECT date_trunc('month', min(ts)) FROM log_vis),
                                       (SELECT date_trunc('month', max(ts)) FROM log_vis) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))
),
as_of_state AS (
    SELECT m.month, l.customer, l.farm, l.pond,
           arg_max(l.effective_type, (l.ts, l.row_no)) FILTER (WHERE l.ts IS NOT NULL) AS effective_type,
           bool_or(l.partial) AS has_partial
    FROM months m JOIN log_vis l
      ON l.ts IS NULL OR l.ts < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP)
    GROUP BY m.month, l.customer, l.farm, l.pond
    HAVING count(l.ts) > 0
),
as_of_status AS (
    SELECT month, customer, farm, pond,
           CASE WHEN effective_type LIKE '%full%' THEN 'Full H'
                WHEN effective_type LIKE '%partial%' OR has_partial THEN 'Partial H'
                ELSE 'Running' END AS status
    FROM as_of_state
)
