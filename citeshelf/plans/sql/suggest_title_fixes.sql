-- uses: title_fix_worklist
WITH sightings AS (
    SELECT issn_l, trim(source_name, E' \t\r\n') AS title, count(*) AS seen
    FROM (
        SELECT issn_l, source_name FROM works
        UNION ALL SELECT issn_l, source_name FROM referenced_works
        UNION ALL SELECT issn_l, display_name FROM raw_sources
    )
    GROUP BY ALL
)
SELECT issn_l, source_name, reason, activity, title, seen
FROM title_fix_worklist JOIN sightings USING (issn_l)
WHERE title <> '' AND NOT regexp_matches(title, '\x{221A}|\x{00AC}|\x{201A}\x{00C4}')
QUALIFY row_number() OVER (PARTITION BY issn_l ORDER BY seen DESC, title) = 1
