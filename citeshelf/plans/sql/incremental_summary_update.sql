-- Both sides are counted in full here, which the incremental result has to equal.
-- uses: latest_works merged_works latest_catalog
WITH corpora AS (
    SELECT 'before' AS side, issn_l, referenced_works FROM latest_works
    UNION ALL SELECT 'after', issn_l, referenced_works FROM merged_works
), counted AS (
    SELECT side, 'work' AS what, issn_l FROM corpora
    UNION ALL
    SELECT side, 'citation', issn_l
    FROM (SELECT side, unnest(referenced_works) AS id FROM corpora) JOIN latest_catalog USING (id)
)
SELECT issn_l,
       count(*) FILTER (side = 'before' AND what = 'work') AS works_before,
       count(*) FILTER (side = 'after' AND what = 'work') AS works_after,
       count(*) FILTER (side = 'before' AND what = 'citation') AS citations_before,
       count(*) FILTER (side = 'after' AND what = 'citation') AS citations_after
FROM counted WHERE issn_l <> '' GROUP BY issn_l
HAVING works_before <> works_after OR citations_before <> citations_after
