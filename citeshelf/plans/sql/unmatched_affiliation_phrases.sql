-- uses: stored_authorships classify_authorships
WITH uses AS (
    SELECT DISTINCT work_id, pos, nullif(author_id, '') AS author_id,
           trim(regexp_replace(lower(unnest(regexp_split_to_array(text, '[,;]'))), '[ \t\r\n]+', ' ', 'g'), ' .')
               AS phrase
    FROM (
        SELECT work_id, pos, s.author_id, unnest(raw_affiliations) AS text
        FROM stored_authorships s JOIN classify_authorships USING (work_id, pos) WHERE status = 'unclassified'
    )
), members AS (
    SELECT DISTINCT author_id, unnest(string_split(schools, '; ')) AS school FROM classify_authorships
), likeliest AS (
    SELECT phrase, school, count(DISTINCT author_id) AS votes FROM uses JOIN members USING (author_id) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY votes DESC, school) = 1
)
SELECT phrase, count(*) AS n_authorships, count(DISTINCT author_id) AS n_authors,
       count(DISTINCT author_id) FILTER (author_id IN (SELECT author_id FROM members)) AS n_placed,
       any_value(school) AS likely_school, any_value(votes) / n_placed AS school_share
FROM uses LEFT JOIN likeliest USING (phrase) WHERE phrase <> '' GROUP BY phrase HAVING n_authors >= 2
