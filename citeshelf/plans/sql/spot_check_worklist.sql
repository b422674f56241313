-- uses: credited_works stored_authorships
SELECT unit_kind, unit, unit_books, work_id, title, author_id
FROM (
    SELECT *, count(*) OVER (PARTITION BY unit_kind, unit) AS unit_books
    FROM credited_works WHERE credit = 'confident' AND category = 'book'
)
JOIN (SELECT * FROM stored_authorships QUALIFY count(*) OVER (PARTITION BY work_id) = 1) USING (work_id)
WHERE unit_books <= 3
