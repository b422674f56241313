-- uses: latest_described_works
SELECT id, title, year, is_oa, citations, url, publication_date, type, issn_l, source_name
FROM latest_described_works WHERE publication_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
