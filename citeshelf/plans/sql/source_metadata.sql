-- Every source record with the subjects of its most frequent topic.
SELECT id, issn_l, host_organization_name AS publisher, type AS source_type,
       topic.domain.display_name AS subject_domain, topic.field.display_name AS subject_field,
       topic.subfield.display_name AS subject_subfield, retrieved_at
FROM (
    SELECT *, [t FOR t IN topics IF coalesce(t.count, 0) = most][1] AS topic
    FROM (SELECT *, list_max([coalesce(t.count, 0) FOR t IN topics]) AS most FROM raw_sources)
)
