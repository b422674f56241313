-- uses: apply_department_classification authorship_details
WITH placed AS (
    SELECT author_id, work_id, publication_year, unnest(string_split(departments, '; ')) AS department
    FROM apply_department_classification JOIN authorship_details USING (work_id, pos)
    WHERE status = 'department' AND author_id <> ''
), spans AS (
    SELECT author_id, department, min(publication_year) AS first_year, max(publication_year) AS last_year
    FROM placed WHERE publication_year > 0 GROUP BY ALL
), overlapping AS (
    SELECT author_id FROM spans a JOIN spans b USING (author_id)
    WHERE a.department <> b.department AND a.first_year <= b.last_year AND b.first_year <= a.last_year
)
SELECT author_id, string_agg(DISTINCT department, '; ' ORDER BY department) AS departments,
       count(DISTINCT department)::INT AS n_departments, count(DISTINCT work_id) AS n_works,
       CASE WHEN author_id IN (SELECT author_id FROM overlapping) THEN 'interleaved' ELSE 'split' END AS pattern
FROM placed GROUP BY author_id HAVING n_departments > 1
