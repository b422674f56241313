-- The by-title table with the lower-cased cells that a search looks at.
-- uses: consolidate_by_title
SELECT *, [
    lower(coalesce(cell, ''))
    FOR cell IN [source_name, issn_ls, publishers, source_type, subject_domain, subject_field, subject_subfield]
] AS cells
FROM consolidate_by_title
