-- uses: described_works
SELECT row_number() OVER (ORDER BY citations DESC, id, retrieved_at DESC)::INT AS rank,
       id, title, year, is_oa, citations, url
FROM described_works WHERE citations IS NOT NULL QUALIFY rank <= 20
