-- Each department with its schools, and whether its name alone tells which they are.
-- uses: org_chart_to_lookup
SELECT department_name AS department, list(school_or_division ORDER BY school_or_division) AS parents,
       bool_or(is_joint) OR count(*) = 1 AS settled
FROM org_chart_to_lookup GROUP BY department_name
