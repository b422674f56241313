-- uses: citation_edges
SELECT issn_l, citing_year, count(*) AS citations_total,
       count(*) FILTER (is_oa) AS citations_oa, count(*) FILTER (NOT is_oa) AS citations_non_oa
FROM citation_edges WHERE issn_l <> '' GROUP BY ALL
