SELECT publication_year AS year, count(*) AS count FROM works WHERE publication_year IS NOT NULL GROUP BY ALL
