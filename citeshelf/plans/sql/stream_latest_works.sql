-- uses: latest_works
SELECT id, display_name, issn_l, cited_by_count, is_oa, retrieved_at, first_retrieved_at
FROM latest_works JOIN (SELECT id, min(retrieved_at) AS first_retrieved_at FROM works GROUP BY id) USING (id)
