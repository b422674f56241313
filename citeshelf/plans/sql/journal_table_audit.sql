-- uses: apply_title_overrides consolidate_by_title citation_edges
SELECT j.*, t.*, w.*, reference_entries - edges AS unresolved_entries, edges_without_issn
FROM (
    SELECT count(*) AS journals, count(publisher) AS with_publisher, count(*) - count(source_name) AS untitled
    FROM apply_title_overrides
) j
POSITIONAL JOIN (
    SELECT count(*) AS title_groups, count(*) FILTER (n_issns_merged > 1) AS merged_groups,
           coalesce(sum(works_total), 0)::BIGINT AS works_counted,
           coalesce(sum(citations_total), 0)::BIGINT AS citations_counted
    FROM consolidate_by_title
) t
POSITIONAL JOIN (
    SELECT count(*) AS works_rows, count(*) FILTER (coalesce(issn_l, '') = '') AS works_without_issn,
           coalesce(sum(len(referenced_works)), 0)::BIGINT AS reference_entries
    FROM works
) w
POSITIONAL JOIN (
    SELECT count(*) AS edges, count(*) FILTER (coalesce(issn_l, '') = '') AS edges_without_issn FROM citation_edges
) e
