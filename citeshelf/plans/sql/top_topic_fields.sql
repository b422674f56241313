SELECT row_number() OVER (ORDER BY count(*) DESC, topic_field)::INT AS rank, topic_field AS name, count(*) AS count
FROM works WHERE topic_field IS NOT NULL GROUP BY topic_field QUALIFY rank <= 15
