-- The consolidated titles that may appear in a ranking of journals.
-- uses: consolidate_by_title
SELECT *, coalesce(source_name, issn_ls) AS name FROM consolidate_by_title
WHERE coalesce(source_type, 'journal') = 'journal'
