SELECT issn_l, publication_year, min(nullif(source_name, '')) AS source_name, count(*) AS works_total,
       count(*) FILTER (is_oa) AS works_oa, count(*) FILTER (is_oa IS NOT TRUE) AS works_non_oa
FROM works WHERE issn_l <> '' GROUP BY issn_l, publication_year
