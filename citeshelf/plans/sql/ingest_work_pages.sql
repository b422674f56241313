-- uses: page_records
WITH decoded AS (
    SELECT *, from_json(
        record -> 'authorships',
        '[{"author": {"id": "VARCHAR"}, "raw_affiliation_strings": ["VARCHAR"], "institutions": [{"id": "VARCHAR"}]}]'
    ) AS authorships
    FROM page_records WHERE (record ->> 'id') <> ''
), at_home AS (
    SELECT *, list_filter([
        {
            author_id: a.author.id,
            raw_affiliations: coalesce(a.raw_affiliation_strings, []),
            institution_ids: list_sort(list_distinct([
                i.id FOR i IN a.institutions IF i.id IN ('https://catalog.example/I1', 'https://catalog.example/I2')
            ]))
        } FOR a IN coalesce(authorships, [])
    ], lambda entry: len(entry.institution_ids) > 0) AS home
    FROM decoded
)
SELECT page_id, pos, record ->> 'id' AS id, record ->> 'display_name' AS display_name,
       (record ->> 'publication_year')::INT AS publication_year,
       (record ->> 'publication_date')::DATE AS publication_date,
       record ->> 'type' AS type,
       record ->> '$.primary_location.source.issn_l' AS issn_l,
       record ->> '$.primary_location.source.display_name' AS source_name,
       (record ->> 'cited_by_count')::BIGINT AS cited_by_count,
       (record ->> '$.open_access.is_oa')::BOOLEAN AS is_oa,
       record ->> '$.open_access.oa_status' AS oa_status,
       record ->> '$.primary_topic.field.display_name' AS topic_field,
       [(f ->> 'display_name') FOR f IN funders IF (f ->> 'display_name') IS NOT NULL] AS funder_names,
       json_extract_string(record, '$.referenced_works[*]') AS referenced_works,
       to_json(home)::VARCHAR AS authorships_json, len(home)::INT AS n_home_authorships, retrieved_at
FROM at_home
