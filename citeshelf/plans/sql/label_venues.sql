-- uses: described_records
SELECT id, retrieved_at, venue, list_position(labels, venue)::INT AS rule FROM described_records
