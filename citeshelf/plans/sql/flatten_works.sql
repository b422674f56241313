WITH at_home AS (
    SELECT *, list_filter([
        {
            author_id: a.author.id,
            raw_affiliations: coalesce(a.raw_affiliation_strings, []),
            institution_ids: list_sort(list_distinct([
                i.id FOR i IN a.institutions IF i.id IN ('https://catalog.example/I1', 'https://catalog.example/I2')
            ]))
        } FOR a IN coalesce(authorships, [])
    ], lambda entry: len(entry.institution_ids) > 0) AS home
    FROM raw_works
)
SELECT id, display_name, publication_year, publication_date, type,
       primary_location.source.issn_l AS issn_l, primary_location.source.display_name AS source_name,
       cited_by_count, open_access.is_oa AS is_oa, open_access.oa_status AS oa_status,
       primary_topic.field.display_name AS topic_field,
       coalesce([f.display_name FOR f IN funders IF f.display_name IS NOT NULL], []) AS funder_names,
       coalesce(referenced_works, []) AS referenced_works,
       to_json(home)::VARCHAR AS authorships_json, len(home)::INT AS n_home_authorships, retrieved_at
FROM at_home
