SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS rank, name, count(*) AS count
FROM (SELECT unnest(funder_names) AS name FROM works) WHERE name IS NOT NULL GROUP BY name QUALIFY rank <= 15
