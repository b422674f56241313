-- uses: classify_authorships org_chart_to_lookup
WITH in_departments AS (
    SELECT * FROM (
        SELECT author_id, work_id, string_split(schools, '; ') AS named,
               unnest(string_split(departments, '; ')) AS department_name
        FROM classify_authorships WHERE author_id <> '' AND status = 'department'
    )
    JOIN org_chart_to_lookup USING (department_name)
), in_schools AS (
    SELECT author_id, work_id, unnest(string_split(schools, '; ')) AS school_or_division
    FROM classify_authorships WHERE author_id <> '' AND status IN ('school', 'institution')
)
SELECT author_id, 'department' AS unit_kind, department_name AS unit,
       string_agg(DISTINCT school_or_division, '; ' ORDER BY school_or_division)
           FILTER (list_contains(named, school_or_division)) AS schools,
       count(DISTINCT work_id) AS n_works
FROM in_departments GROUP BY author_id, department_name
UNION ALL
SELECT author_id, 'school', school_or_division, school_or_division, count(DISTINCT work_id)
FROM in_schools ANTI JOIN in_departments USING (author_id, school_or_division) GROUP BY author_id, school_or_division
