-- Every row of works with its category and the columns that listings show.
SELECT * REPLACE (coalesce(is_oa, false) AS is_oa),
       coalesce(nullif(display_name, ''), 'Untitled') AS title, publication_year AS year, cited_by_count AS citations,
       replace(id, 'https://catalog.example/', 'https://explore.catalog.example/works/') AS url,
       CASE
           WHEN type IN ('article', 'review', 'book-chapter') THEN 'article'
           WHEN type = 'book' AND NOT EXISTS (
               SELECT 1 FROM excluded_book_sources e
               WHERE nullif(trim(e.source_name, E' \t\r\n'), '') = trim(w.source_name, E' \t\r\n')
           ) THEN 'book'
           ELSE 'other'
       END AS category
FROM works w
