-- The most recently retrieved row of each citable work.
SELECT * FROM referenced_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1
