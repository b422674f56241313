-- uses: credited_works unit_citations
SELECT unit_kind, unit,
       count(*) FILTER (what = 'article' AND credit = 'confident') AS works_published_confident,
       count(*) FILTER (what = 'article' AND credit = 'footnote') AS works_published_footnote,
       count(*) FILTER (what = 'citation' AND credit = 'confident') AS citations_made_confident,
       count(*) FILTER (what = 'citation' AND credit = 'footnote') AS citations_made_footnote,
       count(*) FILTER (what = 'other' AND credit = 'confident') AS other_works_count
FROM (
    SELECT unit_kind, unit, credit, category AS what FROM credited_works
    UNION ALL SELECT unit_kind, unit, credit, 'citation' FROM unit_citations
)
GROUP BY ALL
