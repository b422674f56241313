-- uses: described_works
SELECT id, retrieved_at, type, category FROM described_works
