-- uses: merge_journal_metadata stored_authorships charted_departments
WITH written(lookup, key, value) AS (
    SELECT 'title_overrides', issn_l, title FROM title_overrides
    UNION ALL SELECT 'publisher_aliases', source_publisher, canonical_publisher FROM publisher_aliases
    UNION ALL SELECT 'author_overrides', author_id, department_or_school FROM author_overrides
), entries AS (
    SELECT lookup, nullif(trim(key, E' \t\r\n'), '') AS key, nullif(trim(value, E' \t\r\n'), '') AS value,
           count(*) AS n_rows
    FROM written GROUP BY 1, 2, 3
), in_use(lookup, key, is_used) AS (
    SELECT 'title_overrides', issn_l, true FROM merge_journal_metadata
    UNION SELECT 'publisher_aliases', publisher, true FROM merge_journal_metadata
    UNION SELECT 'author_overrides', author_id, true FROM stored_authorships
), units AS (
    SELECT department FROM charted_departments UNION SELECT column_name FROM (DESCRIBE org_chart)
), judged AS (
    SELECT *, CASE WHEN key IS NULL OR value IS NULL THEN 'blank'
                   WHEN lookup = 'author_overrides' AND value NOT IN (FROM units) THEN 'unknown_value'
                   WHEN is_used IS NULL THEN 'unknown_key' END AS fault
    FROM entries LEFT JOIN in_use USING (lookup, key)
)
SELECT lookup, key, value, coalesce(fault, 'outvoted') AS problem, n_rows FROM judged
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY lookup, key, fault ORDER BY value) > 1
