-- uses: proper_journals
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY count DESC, name, issn_ls)::INT AS rank,
       issn_ls, name, count
FROM (
    SELECT unnest(['published', 'cited']) AS measure, unnest([works_total, citations_total]) AS count, issn_ls, name
    FROM proper_journals
)
WHERE count > 0 QUALIFY rank <= 15
