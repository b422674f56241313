-- The corpus after a routine refresh: the latest row of each work, stored or on a landed page.
-- uses: ingest_work_pages
SELECT * EXCLUDE (page_id, pos, n_home_authorships)
FROM (SELECT * FROM works UNION ALL BY NAME SELECT * FROM ingest_work_pages)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC, page_id DESC NULLS LAST, pos DESC) = 1
