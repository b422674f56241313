-- At most one canonical name per publisher.
SELECT publisher, min(canonical) AS canonical
FROM (
    SELECT trim(source_publisher, E' \t\r\n') AS publisher, trim(canonical_publisher, E' \t\r\n') AS canonical
    FROM publisher_aliases
)
WHERE publisher <> '' AND canonical <> '' GROUP BY publisher
