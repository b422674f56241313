-- uses: unit_articles
SELECT unit_kind, unit, row_number() OVER (PARTITION BY unit_kind, unit ORDER BY count(*) DESC, name)::INT AS rank,
       name, count(*) AS count
FROM (SELECT unit_kind, unit, unnest(funder_names) AS name FROM unit_articles)
WHERE name IS NOT NULL GROUP BY unit_kind, unit, name QUALIFY rank <= 15
