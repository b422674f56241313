-- uses: classify_authorships org_chart_to_lookup
WITH trials AS (
    SELECT work_id, pos, author_id, departments AS department FROM classify_authorships
    WHERE author_id <> '' AND len(string_split(departments, '; ')) = 1
), mentions AS (
    SELECT author_id, work_id AS other_work, status = 'department' AS is_department,
           unnest(string_split(coalesce(departments, schools), '; ')) AS unit
    FROM classify_authorships
), others AS (
    SELECT DISTINCT work_id, pos, is_department, unit FROM trials JOIN mentions USING (author_id)
    WHERE other_work <> work_id
), history AS (
    SELECT * FROM others
    EXCEPT
    SELECT work_id, pos, false, school_or_division
    FROM others JOIN org_chart_to_lookup ON is_department AND unit = department_name
), outcomes AS (
    SELECT department,
           CASE WHEN count(unit) = 0 THEN 'none' WHEN count(unit) > 1 THEN 'several'
                WHEN bool_or(is_department AND unit = department) THEN 'same'
                WHEN count(department_name) > 0 THEN 'parent' ELSE 'wrong' END AS outcome
    FROM trials LEFT JOIN history USING (work_id, pos)
    LEFT JOIN org_chart_to_lookup ON NOT is_department AND unit = school_or_division AND department = department_name
    GROUP BY work_id, pos, department
)
SELECT department, count(*) AS tested, count(*) FILTER (outcome = 'none') AS no_history,
       count(*) FILTER (outcome = 'several') AS several_units, count(*) FILTER (outcome = 'same') AS same_department,
       count(*) FILTER (outcome = 'parent') AS parent_school, count(*) FILTER (outcome = 'wrong') AS wrong_unit,
       wrong_unit / nullif(same_department + parent_school + wrong_unit, 0) AS error_rate
FROM outcomes GROUP BY department
