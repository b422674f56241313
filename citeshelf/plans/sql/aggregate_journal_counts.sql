-- An exact half of a hundredth is an exact double once scaled by 100, so round_even sees it as one.
-- uses: citation_edges
WITH events AS (
    SELECT true AS published, issn_l, nullif(source_name, '') AS name, coalesce(is_oa, false) AS is_oa FROM works
    UNION ALL SELECT false, issn_l, nullif(source_name, ''), is_oa FROM citation_edges
)
SELECT issn_l, coalesce(min(name) FILTER (published), min(name)) AS source_name,
       count(*) FILTER (published) AS works_total,
       count(*) FILTER (published AND is_oa) AS works_oa,
       count(*) FILTER (published AND NOT is_oa) AS works_non_oa,
       count(*) FILTER (NOT published) AS citations_total,
       count(*) FILTER (NOT published AND is_oa) AS citations_oa,
       count(*) FILTER (NOT published AND NOT is_oa) AS citations_non_oa,
       round_even(100 * works_total / nullif(citations_total, 0), 0) / 100 AS works_to_citations_ratio
FROM events WHERE issn_l <> '' GROUP BY issn_l
