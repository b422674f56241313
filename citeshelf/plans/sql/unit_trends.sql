-- uses: unit_articles
SELECT unit_kind, unit, year, count(*) AS count FROM unit_articles GROUP BY ALL
