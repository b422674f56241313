-- uses: ingest_work_pages
SELECT page_id, pos, id, publication_year, issn_l, is_oa, cited_by_count, n_home_authorships, retrieved_at
FROM ingest_work_pages
