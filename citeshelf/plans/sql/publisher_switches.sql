-- uses: aliased_journals
WITH years AS (
    SELECT issn_l, min(publication_year) AS first_year, max(publication_year) AS last_year
    FROM works WHERE publication_year > 0 GROUP BY issn_l
)
SELECT source_name, publisher, count(*) AS n_issns, sum(works_total)::BIGINT AS works_total,
       sum(citations_total)::BIGINT AS citations_total, min(first_year) AS first_year, max(last_year) AS last_year
FROM aliased_journals LEFT JOIN years USING (issn_l)
WHERE source_name IN (SELECT source_name FROM aliased_journals GROUP BY ALL HAVING count(DISTINCT publisher) > 1)
GROUP BY source_name, publisher
