-- uses: unit_journals_cited
SELECT unit_kind, unit, rank, issn_ls, name, count, running / total AS cumulative_share
FROM (
    SELECT *, sum(count) OVER (PARTITION BY unit_kind, unit ORDER BY rank) AS running,
           sum(count) OVER (PARTITION BY unit_kind, unit) AS total
    FROM unit_journals_cited
)
WHERE 5 * (running - count) < 4 * total
