-- uses: described_works
WITH books AS (SELECT * FROM described_works WHERE category = 'book')
SELECT 'stats' AS section, unnest([1, 2, 3]) AS rank, unnest(['count', 'oa_count', 'oa_pct']) AS name,
       NULL::INT AS year, NULL::VARCHAR AS url,
       unnest([n, n_open, coalesce(round_even(1000 * n_open / nullif(n, 0), 0) / 10, 0)]) AS value
FROM (SELECT count(*) AS n, count(*) FILTER (is_oa) AS n_open FROM books)
UNION ALL
SELECT 'series', row_number() OVER (ORDER BY count(*) DESC, source_name)::INT AS rank, source_name, NULL, NULL, count(*)
FROM books WHERE source_name <> '' GROUP BY source_name QUALIFY rank <= 15
UNION ALL
SELECT 'cited', row_number() OVER (ORDER BY citations DESC, id, retrieved_at DESC)::INT AS rank,
       title, year, url, citations
FROM books WHERE citations IS NOT NULL QUALIFY rank <= 20
