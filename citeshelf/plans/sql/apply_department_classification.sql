-- uses: classify_authorships author_standing usable_author_overrides
WITH history AS (
    SELECT author_id, count(*) AS n_units,
           string_agg(unit, '; ' ORDER BY unit) FILTER (unit_kind = 'department') AS departments,
           nullif(array_to_string(list_sort(list_distinct(flatten(list(string_split(schools, '; '))))), '; '), '')
               AS schools
    FROM author_standing GROUP BY author_id
)
SELECT c.work_id, c.pos, c.author_id,
       CASE WHEN o.author_id IS NOT NULL THEN 'override' WHEN c.status <> 'unclassified' THEN c.status
            WHEN n_units = 1 THEN 'propagated' WHEN n_units > 1 THEN 'shared_appointment_unresolved'
            ELSE 'needs_review' END AS status,
       CASE WHEN o.author_id IS NOT NULL THEN o.departments WHEN c.status <> 'unclassified' THEN c.departments
            ELSE h.departments END AS departments,
       CASE WHEN o.author_id IS NOT NULL THEN o.schools WHEN c.status <> 'unclassified' THEN c.schools
            ELSE h.schools END AS schools
FROM classify_authorships c
LEFT JOIN usable_author_overrides o ON o.author_id = c.author_id
LEFT JOIN history h ON h.author_id = c.author_id
