-- uses: unit_credits charted_departments
SELECT row_number() OVER (ORDER BY unit_kind DESC, parents[1], unit)::INT AS pos, unit_kind, unit,
       parents[1] AS group_name, array_to_string(parents, '; ') AS school_or_division
FROM (SELECT DISTINCT unit_kind, unit FROM unit_credits)
LEFT JOIN charted_departments ON unit_kind = 'department' AND unit = department
