SELECT count(*) AS total_works, count(*) FILTER (is_oa) AS oa_works,
       coalesce(round_even(1000 * oa_works / nullif(total_works, 0), 0) / 10, 0) AS oa_pct,
       coalesce(sum(cited_by_count), 0)::BIGINT AS total_citations_received,
       coalesce(round_even(10 * total_citations_received / nullif(total_works, 0), 0) / 10, 0)
           AS avg_citations_per_work,
       count(DISTINCT issn_l) AS distinct_journals_published_in
FROM works
