-- uses: latest_catalog
SELECT e.work_id, e.citing_year, e.is_oa, e.cited_id, c.issn_l, c.source_name, c.publication_year AS cited_year
FROM (
    SELECT id AS work_id, publication_year AS citing_year, coalesce(is_oa, false) AS is_oa,
           unnest(referenced_works) AS cited_id
    FROM works
) e
JOIN latest_catalog c ON c.id = e.cited_id
