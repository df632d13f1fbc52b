, links AS (
    SELECT customer, farm, 'code:' || customer_code AS link FROM dim WHERE customer_code <> ''
    UNION ALL
    SELECT customer, farm, 'name:' || customer FROM dim WHERE customer <> ''
), adj AS (
    SELECT a.customer AS c1, a.farm AS f1, b.customer AS c2, b.farm AS f2 FROM links a JOIN links b ON a.link = b.link
), reach(c1, f1, c2, f2) AS (
    SELECT customer, farm, customer, farm FROM dim
    UNION
    SELECT r.c1, r.f1, a.c2, a.f2 FROM reach r JOIN adj a ON a.c1 = r.c2 AND a.f1 = r.f2
), labelled AS (
    SELECT c1 AS customer, f1 AS farm, min({'c': c2, 'f': f2}) AS label FROM reach GROUP BY c1, f1
), groups AS (
    SELECT l.label, count(*) AS group_size, count(DISTINCT d.customer_code) FILTER (WHERE d.customer_code <> '') AS group_codes
    FROM labelled l JOIN dim d ON d.customer = l.customer AND d.farm = l.farm GROUP BY l.label
)
SELECT l.customer, l.farm, l.label.c AS group_customer, l.label.f AS group_farm, g.group_size, g.group_codes
FROM labelled l JOIN groups g ON g.label = l.label
