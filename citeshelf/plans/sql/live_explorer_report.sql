-- uses: described_records
WITH kept AS (
    SELECT *, coalesce(cited_by_count, 0) AS citations, coalesce(nullif(display_name, ''), 'Untitled') AS title,
           row_number() OVER (ORDER BY coalesce(cited_by_count, 0) DESC, id)::INT AS place
    FROM (SELECT * FROM described_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
    WHERE year(publication_date) BETWEEN 2024 AND 2025
      AND list_contains(flatten([[i.ror FOR i IN a.institutions] FOR a IN authorships]), 'https://registry.example/r1')
    QUALIFY place <= 10000
), totals AS (
    SELECT count(*) AS n, count(*) FILTER (open_access.is_oa) AS n_open, sum(citations) AS cited,
           coalesce(sum(apc_list.value_usd), 0)::DOUBLE AS charges
    FROM kept HAVING n > 0
), mentions AS (
    SELECT 'oa' AS section, oa_name AS name FROM kept
    UNION ALL SELECT 'venues', venue FROM kept
    UNION ALL SELECT 'concepts', unnest([c.display_name FOR c IN concepts IF c.level BETWEEN 0 AND 2]) FROM kept
    UNION ALL SELECT 'funders', unnest([
        coalesce(nullif(f.name, ''), nullif(f.display_name, ''), nullif(string_split(f.id, '/')[-1], ''),
                 'Unknown Funder')
        FOR f IN funders
    ]) FROM kept
)
SELECT 'stats' AS section, unnest([1, 2, 3, 4, 5, 6]) AS pos,
       unnest(['total_works', 'oa_works', 'oa_pct', 'total_citations', 'avg_citations', 'apc_total_usd']) AS name,
       unnest([n, n_open, round(1000 * n_open / n) / 10, cited, round(10 * cited / n) / 10, charges]) AS value
FROM totals
UNION ALL
SELECT 'trends', row_number() OVER (ORDER BY publication_year)::INT, publication_year::VARCHAR, count(*)
FROM kept WHERE publication_year <> 0 GROUP BY publication_year
UNION ALL
SELECT section, row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, name)::INT AS pos, name, count(*)
FROM mentions WHERE name IS NOT NULL GROUP BY section, name QUALIFY pos <= 10 OR section = 'oa'
UNION ALL
SELECT 'works', place, CASE WHEN length(title) > 70 THEN left(title, 67) || '…' ELSE title END, citations
FROM kept WHERE place <= 10
