-- All the journals that each unit cites, ranked.
-- uses: unit_citations journal_members
SELECT unit_kind, unit, row_number() OVER (PARTITION BY unit_kind, unit ORDER BY count(*) DESC, name, issn_ls) AS rank,
       issn_ls, name, count(*) AS count
FROM unit_citations JOIN journal_members USING (issn_l) WHERE credit = 'confident'
GROUP BY unit_kind, unit, issn_ls, name
