-- uses: searchable_journals
SELECT view_name,
       row_number() OVER (
           PARTITION BY view_name
           ORDER BY CASE view_name WHEN 'default' THEN citations_total WHEN 'by_ratio' THEN works_to_citations_ratio END
                        DESC NULLS LAST,
                    CASE view_name WHEN 'by_title' THEN lower(source_name) END NULLS LAST,
                    issn_ls
       )::INT AS pos,
       source_name, issn_ls, publishers, source_type, works_total, citations_total, works_to_citations_ratio,
       count(*) OVER (PARTITION BY view_name) AS total_matches
FROM (
    SELECT *, unnest(['default', 'by_title', 'by_ratio']) AS view_name, unnest(['', 'press', 'journal']) AS search_text
    FROM searchable_journals
)
WHERE list_bool_or([contains(cell, search_text) FOR cell IN cells]) QUALIFY pos <= 500
