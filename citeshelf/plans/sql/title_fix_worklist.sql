-- uses: apply_title_overrides
SELECT row_number() OVER (ORDER BY works_total + citations_total DESC, issn_l) AS rank, issn_l, source_name,
       CASE WHEN source_name IS NULL THEN 'missing' ELSE 'garbled' END AS reason,
       works_total + citations_total AS activity
FROM apply_title_overrides
WHERE NOT overridden AND (source_name IS NULL OR regexp_matches(source_name, '\x{221A}|\x{00AC}|\x{201A}\x{00C4}'))
