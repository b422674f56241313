-- uses: unit_articles
SELECT unit_kind, unit, row_number() OVER (PARTITION BY unit_kind, unit ORDER BY citations DESC, id)::INT AS rank,
       id, title, year, is_oa, citations, url
FROM unit_articles WHERE citations IS NOT NULL QUALIFY rank <= 20
