-- uses: credited_works unit_citations unit_stats
SELECT unit_kind, unit,
       row_number() OVER (PARTITION BY unit_kind, unit ORDER BY coalesce(n, 0) DESC, work_id)::INT AS rank,
       work_id, coalesce(n, 0) AS citations_made,
       works_published_footnote / (works_published_confident + works_published_footnote) AS footnote_work_share,
       citations_made_footnote / nullif(citations_made_confident + citations_made_footnote, 0)
           AS footnote_citation_share
FROM credited_works
LEFT JOIN (SELECT unit_kind, unit, work_id, count(*) AS n FROM unit_citations GROUP BY ALL)
    USING (unit_kind, unit, work_id)
JOIN unit_stats USING (unit_kind, unit)
WHERE credit = 'footnote' AND category = 'article' QUALIFY rank <= 20
