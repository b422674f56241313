-- uses: unit_articles journal_members
SELECT unit_kind, unit,
       row_number() OVER (PARTITION BY unit_kind, unit ORDER BY count(*) DESC, name, issn_ls)::INT AS rank,
       issn_ls, name, count(*) AS count
FROM unit_articles JOIN journal_members USING (issn_l) GROUP BY unit_kind, unit, issn_ls, name QUALIFY rank <= 15
