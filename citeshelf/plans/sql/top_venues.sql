-- uses: described_records
SELECT row_number() OVER (ORDER BY count(*) DESC, venue)::INT AS rank, venue AS name, count(*) AS count
FROM described_records GROUP BY venue QUALIFY rank <= 10
