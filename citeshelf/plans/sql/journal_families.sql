WITH RECURSIVE issns AS (
    SELECT DISTINCT issn_l FROM raw_sources WHERE issn_l <> ''
), titles AS (
    SELECT DISTINCT issn_l, nullif(lower(trim(title, E' \t\r\n')), '') AS title
    FROM (
        SELECT issn_l, display_name AS title FROM raw_sources
        UNION SELECT trim(issn_l, E' \t\r\n'), title FROM title_overrides
    )
    JOIN issns USING (issn_l)
), reaches(issn_l, other) AS (
    SELECT issn_l, issn_l FROM issns
    UNION
    SELECT r.issn_l, b.issn_l FROM reaches r JOIN titles a ON a.issn_l = r.other JOIN titles b ON b.title = a.title
)
SELECT issn_l, min(other) AS family_id, count(*) AS family_size FROM reaches GROUP BY issn_l
