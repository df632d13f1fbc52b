, e AS (
    SELECT customer, farm, harvest_type AS type, harvest_date AS d, harvest_kg AS kg FROM log_vis
    UNION ALL
    SELECT customer, farm, harvest_type_2, harvest_date_2, harvest_kg_2 FROM log_vis
), p AS (
    SELECT customer, farm, type,
           CAST(date_trunc('month', CASE WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:[0-5]\d:[0-5]\d)?')
                  OR regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:[0-5]\d:[0-5]\d)?')
                THEN try_strptime(d, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y']) END) AS DATE) AS month,
           CASE WHEN regexp_full_match(replace(trim(kg, __WS__), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(replace(trim(kg, __WS__), ',', '') AS DECIMAL(38, 9)) END AS kg
    FROM e WHERE trim(type, __WS__) <> ''
)
SELECT customer, farm, month, count(*) AS n_entries,
       count(*) FILTER (WHERE lower(trim(type, __WS__)) LIKE '%full%') AS n_full,
       CAST(coalesce(sum(kg), 0) AS DOUBLE) AS kg_total, count(*) FILTER (WHERE kg IS NULL) AS n_unreadable
FROM p WHERE month IS NOT NULL GROUP BY customer, farm, month
