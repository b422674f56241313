-- uses: latest_described_works apply_department_classification authorship_details
WITH per_work AS (
    SELECT work_id AS id, count(affiliation) AS texts,
           count(*) FILTER (status NOT IN ('needs_review', 'shared_appointment_unresolved')) AS sure,
           count(*) FILTER (status = 'shared_appointment_unresolved') AS shared
    FROM apply_department_classification JOIN authorship_details USING (work_id, pos)
    WHERE work_id IN (SELECT id FROM latest_described_works WHERE category = 'book') GROUP BY work_id
), typed AS (
    SELECT * FROM latest_described_works LEFT JOIN per_work USING (id) WHERE type = 'book'
)
SELECT scope, count(id) AS typed_books, count(*) FILTER (category = 'book') AS books, count(texts) AS with_authorship,
       count(*) FILTER (texts > 0) AS with_text, count(*) FILTER (sure > 0) AS confident,
       count(*) FILTER (sure = 0 AND shared > 0) AS footnote_only
FROM (VALUES ('all'), ('window')) scopes(scope) LEFT JOIN typed ON scope = 'all' OR year BETWEEN 2016 AND 2025
GROUP BY scope
