-- uses: citation_edges
SELECT issn_l, count(*) AS citations_total,
       count(*) FILTER (age <= 4) AS age_0_4, count(*) FILTER (age BETWEEN 5 AND 9) AS age_5_9,
       count(*) FILTER (age BETWEEN 10 AND 24) AS age_10_24, count(*) FILTER (age >= 25) AS age_25_up,
       count(*) - count(age) AS undated, quantile_disc(age, 0.5)::INT AS median_age
FROM (
    SELECT issn_l, CASE WHEN citing_year > 0 AND cited_year > 0 THEN greatest(citing_year - cited_year, 0) END AS age
    FROM citation_edges WHERE issn_l <> ''
)
GROUP BY issn_l
