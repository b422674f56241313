-- uses: described_works
SELECT * FROM described_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1
