-- uses: aggregate_journal_counts
SELECT * FROM aggregate_journal_counts
