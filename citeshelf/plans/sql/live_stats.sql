SELECT count(*) AS total_works, count(*) FILTER (open_access.is_oa) AS oa_works,
       coalesce(round(1000 * oa_works / nullif(total_works, 0)) / 10, 0) AS oa_pct,
       coalesce(sum(cited_by_count), 0)::BIGINT AS total_citations,
       coalesce(round(10 * total_citations / nullif(total_works, 0)) / 10, 0) AS avg_citations,
       coalesce(sum(apc_list.value_usd), 0)::DECIMAL(28, 2) AS apc_total_usd
FROM raw_works
