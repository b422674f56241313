-- uses: unit_articles
SELECT unit_kind, unit, row_number() OVER (PARTITION BY unit_kind, unit ORDER BY count(*) DESC, name)::INT AS rank,
       name, count(*) AS count
FROM (SELECT unit_kind, unit, coalesce(oa_status, 'closed') AS name FROM unit_articles)
GROUP BY unit_kind, unit, name QUALIFY rank <= 10
