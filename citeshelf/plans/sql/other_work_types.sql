-- uses: described_works
SELECT type, count(*) AS count, (sum(count(*)) OVER ())::BIGINT AS total
FROM described_works WHERE category = 'other' GROUP BY type
