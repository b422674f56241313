-- uses: overview_stats publication_trends oa_breakdown top_funders top_publishers top_journals top_subjects
-- uses: top_cited_works consolidate_by_title described_works
SELECT 'stats' AS section, unnest(range(1, 7)) AS pos,
       unnest(['total_works', 'oa_works', 'oa_pct', 'total_citations_received', 'avg_citations_per_work',
               'distinct_journals_published_in']) AS name,
       unnest([total_works, oa_works, oa_pct, total_citations_received, avg_citations_per_work,
               distinct_journals_published_in]) AS value
FROM overview_stats
UNION ALL SELECT 'trends', row_number() OVER (ORDER BY year), year::VARCHAR, count FROM publication_trends
UNION ALL SELECT 'oa_breakdown', * FROM oa_breakdown
UNION ALL SELECT 'top_funders', * FROM top_funders
UNION ALL SELECT 'top_publishers', * FROM top_publishers
UNION ALL SELECT 'top_journals_' || measure, rank, name, count FROM top_journals
UNION ALL SELECT 'top_subject_' || level || 's', rank, name, count FROM top_subjects
UNION ALL SELECT 'top_cited_works', rank, title, citations FROM top_cited_works
UNION ALL SELECT 'subscription_summary', rank, issn_ls, works_total FROM consolidate_by_title
UNION ALL SELECT 'books', 1, 'count', count(*) FROM described_works WHERE category = 'book'
UNION ALL SELECT 'other', 1, 'count', count(*) FROM described_works WHERE category = 'other'
