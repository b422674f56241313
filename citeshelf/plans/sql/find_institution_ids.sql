-- uses: latest_records
WITH entries AS (
    SELECT row_number() OVER () AS number, entry.institutions,
           coalesce(len([s FOR s IN entry.raw_affiliation_strings IF contains(lower(s), 'quillmere')]), 0) > 0 AS named
    FROM (SELECT unnest(authorships) AS entry FROM latest_records)
), counted AS (
    SELECT tag.id AS institution_id, min(nullif(tag.ror, '')) AS ror, count(DISTINCT number) AS n_authorships,
           count(DISTINCT number) FILTER (named) AS matching_authorships
    FROM (SELECT number, named, unnest(institutions) AS tag FROM entries) WHERE tag.id <> '' GROUP BY 1
)
SELECT row_number() OVER (ORDER BY matching_authorships DESC, institution_id) AS rank, *,
       matching_authorships / n_authorships AS name_share
FROM counted WHERE matching_authorships > 0
