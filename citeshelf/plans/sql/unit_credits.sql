-- uses: apply_department_classification latest_works
WITH direct AS (
    SELECT work_id, status, 'department' AS unit_kind, unnest(string_split(departments, '; ')) AS unit
    FROM apply_department_classification
    UNION ALL
    SELECT work_id, status, 'school', unnest(string_split(schools, '; ')) FROM apply_department_classification
)
SELECT work_id, unit_kind, unit,
       min(CASE status WHEN 'shared_appointment_unresolved' THEN 'footnote' ELSE 'confident' END) AS credit
FROM (
    SELECT * FROM direct
    UNION ALL
    SELECT work_id, status, 'school', 'arts_and_sciences' FROM direct
    WHERE unit_kind = 'school' AND unit IN ('humanities', 'natural_sciences', 'social_sciences')
)
WHERE work_id IN (SELECT id FROM latest_works WHERE publication_year BETWEEN 2016 AND 2025)
GROUP BY ALL
