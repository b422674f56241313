-- uses: merge_journal_metadata usable_aliases
WITH RECURSIVE reaches(publisher, name) AS (
    SELECT publisher, canonical FROM usable_aliases
    UNION
    SELECT r.publisher, a.canonical FROM reaches r JOIN usable_aliases a ON a.publisher = r.name
), owners AS (
    SELECT publisher, min(name) AS final_name FROM reaches
    WHERE name NOT IN (SELECT publisher FROM usable_aliases)
        OR name IN (SELECT name FROM reaches WHERE name = publisher)
    GROUP BY publisher
)
SELECT coalesce(final_name, publisher) AS owner, count(DISTINCT publisher) AS n_publishers, count(*) AS n_issns,
       sum(works_total)::BIGINT AS works_total, sum(citations_total)::BIGINT AS citations_total
FROM merge_journal_metadata LEFT JOIN owners USING (publisher) WHERE publisher IS NOT NULL GROUP BY 1
