-- uses: searchable_journals
SELECT search_text, issn_ls, source_name, works_total, citations_total
FROM (SELECT *, unnest(['review of', 'éditions', '%', 'repository', '-00']) AS search_text FROM searchable_journals)
WHERE list_bool_or([contains(cell, search_text) FOR cell IN cells])
