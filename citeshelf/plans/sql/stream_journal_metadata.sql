-- uses: source_metadata
SELECT issn_l, * EXCLUDE (issn_l) FROM source_metadata
WHERE issn_l <> '' QUALIFY row_number() OVER (PARTITION BY issn_l ORDER BY retrieved_at, id) = 1
