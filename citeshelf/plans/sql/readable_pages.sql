-- Each page's body if it is one JSON object, and its records if there is a list of them.
SELECT page_id, retrieved_at, page,
       CASE WHEN json_type(page, '$.results') = 'ARRAY' THEN json_extract(page, '$.results[*]') ELSE [] END AS records
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS page FROM work_pages
)
