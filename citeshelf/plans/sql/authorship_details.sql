-- Each authorship's year and its smallest non-empty affiliation string.
-- uses: stored_authorships latest_works
SELECT work_id, pos, publication_year, list_min([nullif(s, '') FOR s IN raw_affiliations]) AS affiliation
FROM stored_authorships JOIN latest_works ON id = work_id
