-- uses: latest_works latest_catalog consolidate_by_title stored_authorships
WITH members AS (
    SELECT unnest(string_split(issn_ls, '; ')) AS member, list_min(string_split(issn_ls, '; ')) AS issn_l, source_name
    FROM consolidate_by_title
), citing AS (
    SELECT DISTINCT members.issn_l, members.source_name, work_id
    FROM (
        SELECT id AS work_id, unnest(referenced_works) AS cited_id
        FROM latest_works WHERE publication_year BETWEEN 2016 AND 2025
    )
    JOIN latest_catalog ON id = cited_id JOIN members ON member = latest_catalog.issn_l
), per_author AS (
    SELECT issn_l, author_id, count(DISTINCT work_id) AS n
    FROM citing JOIN stored_authorships USING (work_id) WHERE author_id <> '' GROUP BY ALL
)
SELECT issn_l, source_name, citing_works, count(author_id) AS citing_authors,
       first(author_id ORDER BY n DESC, author_id) AS top_author_id, max(n) / citing_works AS top_author_share
FROM (SELECT issn_l, source_name, count(*) AS citing_works FROM citing GROUP BY ALL) LEFT JOIN per_author USING (issn_l)
GROUP BY issn_l, source_name, citing_works
