, issue_rows AS (
    SELECT customer, farm, date_trunc('week', ts)::DATE AS week, regexp_extract_all(issues, '\p{L}+') AS words
    FROM log_vis WHERE ts IS NOT NULL
),
farm_words AS (SELECT DISTINCT customer, farm, week, lower(w) AS word FROM (SELECT *, unnest(words) AS w FROM issue_rows)),
counts AS (
    SELECT trim(coalesce(d.zone, ''), __WS__) AS zone, week, word, count(*) AS n_farms
    FROM farm_words f LEFT JOIN dim d ON f.customer = d.customer AND f.farm = d.farm
    GROUP BY ALL
)
SELECT c.zone, c.week, c.word, c.n_farms, coalesce(sum(e.n_farms), 0) / 8 AS usual
FROM counts c LEFT JOIN counts e ON e.zone = c.zone AND e.word = c.word AND e.week < c.week AND e.week >= c.week - 56
WHERE c.week >= (SELECT min(week) FROM issue_rows) + 56
GROUP BY c.zone, c.week, c.word, c.n_farms
HAVING c.n_farms >= 3 AND c.n_farms > 3 * coalesce(sum(e.n_farms), 0) / 8
