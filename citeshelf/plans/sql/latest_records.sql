-- The most recently retrieved row of each nested catalog record.
SELECT * FROM raw_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1
