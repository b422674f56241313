-- uses: credited_works
WITH marked AS (
    SELECT *, credit = 'confident' AND category = 'book' AS is_book FROM credited_works
)
SELECT unit_kind, unit, 'stats' AS section, unnest([1, 2, 3]) AS rank, unnest(['count', 'oa_count', 'oa_pct']) AS name,
       NULL::INT AS year, NULL::VARCHAR AS url,
       unnest([n, n_open, coalesce(round_even(1000 * n_open / nullif(n, 0), 0) / 10, 0)]) AS value
FROM (
    SELECT unit_kind, unit, count(*) FILTER (is_book) AS n, count(*) FILTER (is_book AND is_oa) AS n_open
    FROM marked GROUP BY ALL
)
UNION ALL
SELECT unit_kind, unit, 'series',
       row_number() OVER (PARTITION BY unit_kind, unit ORDER BY count(*) DESC, source_name)::INT AS rank,
       source_name, NULL, NULL, count(*)
FROM marked WHERE is_book AND source_name <> '' GROUP BY unit_kind, unit, source_name QUALIFY rank <= 15
UNION ALL
SELECT unit_kind, unit, 'cited',
       row_number() OVER (PARTITION BY unit_kind, unit ORDER BY citations DESC, id)::INT AS rank,
       title, year, url, citations
FROM marked WHERE is_book AND citations IS NOT NULL QUALIFY rank <= 20
