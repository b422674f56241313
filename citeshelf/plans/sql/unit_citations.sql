-- A row per unit and reference that one of its articles makes to a journal.
-- uses: credited_works latest_catalog
SELECT unit_kind, unit, credit, work_id, issn_l
FROM (SELECT unit_kind, unit, credit, work_id, unnest(referenced_works) AS id FROM credited_works
      WHERE category = 'article')
JOIN latest_catalog USING (id) WHERE issn_l <> ''
