-- uses: stored_authorships match_affiliations
WITH matched AS (
    SELECT work_id, pos, department, school_ambiguous, unnest(coalesce(string_split(schools, '; '), [NULL])) AS school
    FROM (SELECT work_id, pos, unnest(raw_affiliations) AS affiliation FROM stored_authorships)
    JOIN match_affiliations USING (affiliation)
), evidence AS (
    SELECT work_id, pos, bool_or(school_ambiguous) AS ambiguous,
           string_agg(DISTINCT department, '; ' ORDER BY department) AS departments,
           string_agg(DISTINCT school, '; ' ORDER BY school) FILTER (department IS NOT NULL) AS their_schools,
           string_agg(DISTINCT school, '; ' ORDER BY school) AS all_schools
    FROM matched GROUP BY work_id, pos
)
SELECT work_id, pos, author_id,
       CASE WHEN departments IS NOT NULL THEN 'department' WHEN all_schools IS NOT NULL THEN 'school'
            WHEN list_contains(institution_ids, 'https://catalog.example/I2') THEN 'institution'
            ELSE 'unclassified' END AS status,
       departments,
       CASE status WHEN 'department' THEN their_schools WHEN 'institution' THEN 'medicine'
           ELSE all_schools END AS schools,
       coalesce(ambiguous, false) AS school_ambiguous,
       CASE status WHEN 'institution' THEN 'Medicine (unspecified)' END AS label
FROM stored_authorships LEFT JOIN evidence USING (work_id, pos)
