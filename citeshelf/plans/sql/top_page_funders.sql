-- uses: page_records
SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS rank, name, count(*) AS count
FROM (
    SELECT coalesce(
        nullif(f ->> 'name', ''), nullif(f ->> 'display_name', ''),
        nullif(string_split(f ->> 'id', '/')[-1], ''), 'Unknown Funder'
    ) AS name
    FROM (SELECT unnest(funders) AS f FROM page_records)
)
GROUP BY name QUALIFY rank <= 10
