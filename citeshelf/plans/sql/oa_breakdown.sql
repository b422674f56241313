SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS rank, name, count(*) AS count
FROM (SELECT coalesce(oa_status, 'closed') AS name FROM works) GROUP BY name QUALIFY rank <= 10
