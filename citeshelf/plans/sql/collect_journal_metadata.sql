-- uses: source_metadata aggregate_journal_counts
SELECT * FROM source_metadata WHERE issn_l IN (SELECT issn_l FROM aggregate_journal_counts)
