WITH cells AS (
    SELECT school, trim(regexp_replace(cell, '\(joint with[^)]*\)', '', 'gi'), E' \t\r\n') AS name,
           regexp_matches(cell, '\(joint with[^)]*\)', 'i') AS noted
    FROM org_chart UNPIVOT (cell FOR school IN (COLUMNS(*)))
)
SELECT DISTINCT name AS department_name, school AS school_or_division,
       bool_or(noted) OVER (PARTITION BY name) AS is_joint
FROM cells WHERE name <> ''
