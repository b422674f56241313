-- uses: aggregate_journal_counts stream_journal_metadata
SELECT s.*, nullif(publisher, '') AS publisher, nullif(source_type, '') AS source_type,
       nullif(subject_domain, '') AS subject_domain, nullif(subject_field, '') AS subject_field,
       nullif(subject_subfield, '') AS subject_subfield
FROM aggregate_journal_counts s LEFT JOIN stream_journal_metadata USING (issn_l)
