-- uses: unit_credits latest_described_works
SELECT * FROM unit_credits JOIN latest_described_works ON id = work_id
