-- uses: merge_journal_metadata
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY count DESC, name, issn_ls)::INT AS rank,
       issn_ls, name, count
FROM (
    SELECT unnest(['published', 'cited']) AS measure, unnest([works_total, citations_total]) AS count,
           issn_l AS issn_ls, coalesce(source_name, issn_l) AS name
    FROM merge_journal_metadata WHERE coalesce(source_type, 'journal') = 'journal'
)
WHERE count > 0 QUALIFY rank <= 15
