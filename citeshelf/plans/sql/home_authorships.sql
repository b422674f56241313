-- uses: latest_records
WITH entries AS (
    SELECT id AS work_id, unnest(range(len(authorships)))::INT AS pos, unnest(authorships) AS entry FROM latest_records
)
SELECT work_id, pos, entry.author.id AS author_id, coalesce(entry.raw_affiliation_strings, []) AS raw_affiliations,
       list_sort(list(DISTINCT institution.id)) AS institution_ids
FROM (SELECT *, unnest(entry.institutions) AS institution FROM entries)
WHERE institution.id IN ('https://catalog.example/I1', 'https://catalog.example/I2')
GROUP BY ALL
