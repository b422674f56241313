-- uses: apply_department_classification authorship_details
SELECT nullif(author_id, '') AS author_id, count(*) AS n_authorships, count(DISTINCT work_id) AS n_works,
       min(publication_year) FILTER (publication_year > 0) AS first_year,
       max(publication_year) FILTER (publication_year > 0) AS last_year, min(affiliation) AS sample_affiliation
FROM apply_department_classification JOIN authorship_details USING (work_id, pos)
WHERE status = 'needs_review' GROUP BY 1
