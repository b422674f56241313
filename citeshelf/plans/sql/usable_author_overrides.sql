-- The one override that applies to each author, as departments and schools.
-- uses: charted_departments
SELECT author_id, department AS departments,
       CASE WHEN department IS NULL THEN name WHEN settled THEN array_to_string(parents, '; ') END AS schools
FROM (
    SELECT trim(author_id, E' \t\r\n') AS author_id, trim(department_or_school, E' \t\r\n') AS name
    FROM author_overrides
)
LEFT JOIN charted_departments ON department = name
WHERE author_id <> '' AND (department IS NOT NULL OR name IN (SELECT column_name FROM (DESCRIBE org_chart)))
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY name) = 1
