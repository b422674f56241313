-- uses: unit_articles aliased_journals
SELECT unit_kind, unit, row_number() OVER (PARTITION BY unit_kind, unit ORDER BY count(*) DESC, publisher)::INT AS rank,
       publisher AS name, count(*) AS count
FROM unit_articles JOIN aliased_journals USING (issn_l) GROUP BY unit_kind, unit, publisher QUALIFY rank <= 15
