-- uses: latest_records
SELECT id, publication_date, cited_by_count, count(*)::INT AS matching_authorships
FROM (SELECT id, publication_date, cited_by_count, unnest(authorships) AS entry FROM latest_records)
WHERE year(publication_date) BETWEEN 2024 AND 2025
  AND list_has_any([i.ror FOR i IN entry.institutions], ['https://registry.example/r2', 'https://registry.example/r3'])
GROUP BY ALL
