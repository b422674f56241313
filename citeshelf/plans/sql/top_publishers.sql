-- uses: aliased_journals
SELECT row_number() OVER (ORDER BY sum(works_total) DESC, publisher)::INT AS rank, publisher AS name,
       sum(works_total)::BIGINT AS count
FROM aliased_journals GROUP BY publisher QUALIFY rank <= 15
