-- uses: unit_stats unit_trends unit_oa_breakdown unit_top_journals_published unit_top_journals_cited
-- uses: unit_top_funders unit_top_publishers unit_top_cited_works unit_books
SELECT unit_kind, unit, 'stats' AS section, unnest([1, 2, 3, 4, 5]) AS pos,
       unnest(['works_published_confident', 'works_published_footnote', 'citations_made_confident',
               'citations_made_footnote', 'other_works_count']) AS name,
       unnest([works_published_confident, works_published_footnote, citations_made_confident,
               citations_made_footnote, other_works_count]) AS value
FROM unit_stats
UNION ALL
SELECT unit_kind, unit, 'trends', row_number() OVER (PARTITION BY unit_kind, unit ORDER BY year)::INT, year::VARCHAR,
       count
FROM unit_trends
UNION ALL SELECT unit_kind, unit, 'oa_breakdown', rank, name, count FROM unit_oa_breakdown
UNION ALL SELECT unit_kind, unit, 'top_journals_published', rank, name, count FROM unit_top_journals_published
UNION ALL SELECT unit_kind, unit, 'top_journals_cited', rank, name, count FROM unit_top_journals_cited
UNION ALL SELECT unit_kind, unit, 'top_funders', rank, name, count FROM unit_top_funders
UNION ALL SELECT unit_kind, unit, 'top_publishers', rank, name, count FROM unit_top_publishers
UNION ALL SELECT unit_kind, unit, 'top_cited_works', rank, title, citations FROM unit_top_cited_works
UNION ALL SELECT unit_kind, unit, 'books', 1, name, value::BIGINT FROM unit_books WHERE section = 'stats' AND rank = 1
