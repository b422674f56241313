-- uses: classify_authorships authorship_details
SELECT publication_year, count(*) AS authorships,
       count(*) FILTER (status = 'department') AS with_department, count(*) FILTER (status = 'school') AS school_only,
       count(affiliation) - with_department - school_only AS bare, count(*) - count(affiliation) AS no_text,
       (with_department + school_only) / authorships AS named_share
FROM classify_authorships JOIN authorship_details USING (work_id, pos) GROUP BY publication_year
