SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS rank, name, count(*) AS count
FROM (SELECT unnest([c.display_name FOR c IN concepts IF c.level BETWEEN 0 AND 2]) AS name FROM raw_works)
WHERE name IS NOT NULL GROUP BY name QUALIFY rank <= 10
