-- Every record on a readable page, with its funders as a list in either shape.
-- uses: readable_pages
SELECT *, json_extract(record, '$.funders[*]') || json_extract(record, '$.funders.awards[*]') AS funders
FROM (
    SELECT page_id, retrieved_at, unnest(records) AS record, unnest(range(len(records)))::INT AS pos FROM readable_pages
)
