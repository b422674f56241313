-- uses: latest_catalog
SELECT topic_field, count(*) AS n_citations,
       list(age ORDER BY age)[(50 * count(*) + 99) // 100]::INT AS p50_age,
       list(age ORDER BY age)[(90 * count(*) + 99) // 100]::INT AS p90_age
FROM (
    SELECT topic_field, greatest(citing_year - publication_year, 0) AS age
    FROM (SELECT topic_field, publication_year AS citing_year, unnest(referenced_works) AS id FROM works)
    JOIN latest_catalog USING (id) WHERE citing_year > 0 AND publication_year > 0
)
GROUP BY topic_field
