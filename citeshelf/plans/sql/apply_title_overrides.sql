-- uses: merge_journal_metadata
WITH trimmed AS (
    SELECT trim(issn_l, E' \t\r\n') AS issn_l, trim(title, E' \t\r\n') AS title FROM title_overrides
)
SELECT s.* REPLACE (coalesce(title, source_name) AS source_name), title IS NOT NULL AS overridden
FROM merge_journal_metadata s
LEFT JOIN (SELECT issn_l, min(title) AS title FROM trimmed WHERE title <> '' GROUP BY issn_l) USING (issn_l)
