-- uses: latest_works latest_catalog
WITH reads AS (
    SELECT *, count(*) OVER (PARTITION BY issn_l) AS readers
    FROM (
        SELECT DISTINCT w.id, c.issn_l
        FROM (SELECT id, unnest(referenced_works) AS cited_id FROM latest_works) w
        JOIN latest_catalog c ON c.id = cited_id WHERE c.issn_l <> ''
    )
), partners AS (
    SELECT a.issn_l, b.issn_l AS related_issn_l, count(*) AS shared_works,
           count(*) / (a.readers + b.readers - count(*)) AS similarity
    FROM reads a JOIN reads b ON a.id = b.id AND a.issn_l <> b.issn_l
    GROUP BY a.issn_l, b.issn_l, a.readers, b.readers HAVING count(*) >= 2
)
SELECT issn_l, row_number() OVER (PARTITION BY issn_l ORDER BY similarity DESC, related_issn_l)::INT AS rank,
       related_issn_l, shared_works, similarity
FROM partners QUALIFY rank <= 10
