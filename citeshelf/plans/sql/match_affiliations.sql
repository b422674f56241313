-- uses: stored_authorships charted_departments
WITH strings AS (
    SELECT DISTINCT unnest(raw_affiliations) AS affiliation FROM stored_authorships
), phrases AS (
    SELECT department AS phrase FROM charted_departments UNION SELECT pattern FROM school_patterns WHERE pattern <> ''
), contained AS MATERIALIZED (
    SELECT affiliation, phrase FROM strings JOIN phrases ON contains(lower(affiliation), lower(phrase))
), occurrences AS (
    SELECT DISTINCT affiliation, phrase
    FROM (SELECT *, unnest(range(length(affiliation))) AS skipped FROM contained)
    WHERE lower(substr(affiliation, skipped + 1, length(phrase))) = lower(phrase)
      AND NOT regexp_matches(left(affiliation, skipped), '[\pL\pN]\z')
      AND NOT regexp_matches(substr(affiliation, skipped + length(phrase) + 1), '\A[\pL\pN]')
), named AS (
    SELECT affiliation, list(DISTINCT school_or_division) AS named
    FROM occurrences JOIN school_patterns ON pattern = phrase GROUP BY affiliation
), longest AS (
    SELECT * FROM occurrences JOIN charted_departments ON department = phrase
    QUALIFY row_number() OVER (PARTITION BY affiliation ORDER BY length(department) DESC, department) = 1
)
SELECT affiliation, department,
       nullif(array_to_string(list_sort(
           CASE WHEN department IS NULL THEN named WHEN settled THEN parents ELSE list_intersect(parents, named) END
       ), '; '), '') AS schools,
       department IS NOT NULL AND schools IS NULL AS school_ambiguous
FROM strings LEFT JOIN longest USING (affiliation) LEFT JOIN named USING (affiliation)
WHERE affiliation IS NOT NULL
