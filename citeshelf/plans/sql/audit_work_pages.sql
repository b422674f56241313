-- uses: readable_pages
SELECT page_id,
       CASE WHEN page IS NULL THEN 'malformed' WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS status,
       len(records)::INT AS n_records,
       len(list_filter(records, lambda record: coalesce((record ->> 'id'), '') = ''))::INT AS n_without_id,
       page ->> '$.meta.next_cursor' AS next_cursor
FROM readable_pages
