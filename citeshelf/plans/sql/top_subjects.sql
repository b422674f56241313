-- uses: consolidate_by_title
SELECT level, row_number() OVER (PARTITION BY level ORDER BY sum(works_total) DESC, name)::INT AS rank, name,
       sum(works_total)::BIGINT AS count
FROM (
    SELECT unnest(['domain', 'field', 'subfield']) AS level,
           unnest([subject_domain, subject_field, subject_subfield]) AS name, works_total
    FROM consolidate_by_title
)
WHERE name IS NOT NULL GROUP BY level, name QUALIFY rank <= 15
