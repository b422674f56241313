-- uses: unit_journals_cited
SELECT * REPLACE (rank::INT AS rank) FROM unit_journals_cited WHERE rank <= 15
