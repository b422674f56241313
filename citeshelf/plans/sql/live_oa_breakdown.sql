-- uses: described_records
SELECT oa_name AS name, count(*) AS count FROM described_records GROUP BY ALL
