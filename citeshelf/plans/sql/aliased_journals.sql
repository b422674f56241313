-- The journals that have a publisher, after one step of aliases.
-- uses: apply_title_overrides usable_aliases
SELECT issn_l, source_name, coalesce(canonical, publisher) AS publisher, works_total, citations_total
FROM apply_title_overrides j LEFT JOIN usable_aliases USING (publisher) WHERE j.publisher IS NOT NULL
