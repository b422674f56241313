-- uses: aggregate_journal_counts
SELECT 'work' AS kind, id AS lookup_key, count(*) AS mentions
FROM (SELECT unnest(w.referenced_works) AS id FROM works w) ANTI JOIN referenced_works USING (id)
WHERE id <> '' GROUP BY id
UNION ALL
SELECT 'issn', issn_l, works_total + citations_total FROM aggregate_journal_counts ANTI JOIN raw_sources USING (issn_l)
