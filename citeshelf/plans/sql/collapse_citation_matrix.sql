-- uses: citation_matrix
SELECT CASE WHEN grouping(cited_year) = 1 THEN 'journal' ELSE 'cited_year' END AS level, issn_l, cited_year,
       min(source_name) AS source_name, sum(citations_total)::BIGINT AS citations_total,
       sum(citations_oa)::BIGINT AS citations_oa, sum(citations_non_oa)::BIGINT AS citations_non_oa
FROM citation_matrix GROUP BY GROUPING SETS ((issn_l, cited_year), (issn_l))
