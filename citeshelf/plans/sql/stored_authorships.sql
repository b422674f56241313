-- uses: latest_works
WITH decoded AS (
    SELECT id, from_json(
        CASE WHEN json_valid(authorships_json) THEN authorships_json END,
        '[{"author_id": "VARCHAR", "raw_affiliations": ["VARCHAR"], "institution_ids": ["VARCHAR"]}]'
    ) AS entries
    FROM latest_works
)
SELECT id AS work_id, pos, entry.author_id, coalesce(entry.raw_affiliations, []) AS raw_affiliations,
       coalesce(entry.institution_ids, []) AS institution_ids
FROM (SELECT id, unnest(range(len(entries)))::INT AS pos, unnest(entries) AS entry FROM decoded)
