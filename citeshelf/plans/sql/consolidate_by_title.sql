-- uses: apply_title_overrides
WITH members AS (
    SELECT *, CASE WHEN source_name IS NULL THEN issn_l END AS untitled,
           row_number() OVER (ORDER BY works_total + citations_total DESC, issn_l) AS precedence,
           source_name IS NULL OR issn_l = min(issn_l) OVER (PARTITION BY source_name, publisher) AS first_seen
    FROM apply_title_overrides
), titles AS (
    SELECT source_name, string_agg(issn_l, '; ' ORDER BY issn_l) AS issn_ls,
           string_agg(publisher, '; ' ORDER BY issn_l) FILTER (first_seen) AS publishers,
           arg_min(source_type, precedence) AS source_type, arg_min(subject_domain, precedence) AS subject_domain,
           arg_min(subject_field, precedence) AS subject_field,
           arg_min(subject_subfield, precedence) AS subject_subfield,
           count(*) AS n_issns_merged, sum(COLUMNS('^(?:works|citations)_(?:total|oa|non_oa)$'))::BIGINT
    FROM members GROUP BY source_name, untitled
)
SELECT row_number() OVER (ORDER BY works_total DESC, citations_total DESC, source_name NULLS LAST, issn_ls) AS rank, *,
       round_even(100 * works_total / nullif(citations_total, 0), 0) / 100 AS works_to_citations_ratio
FROM titles
