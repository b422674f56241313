-- uses: merged_works
SELECT id, action, display_name, publication_year, issn_l, cited_by_count, is_oa,
       coalesce(len(referenced_works), 0)::INT AS n_references, retrieved_at
FROM merged_works
