SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS rank, name, count(*) AS count
FROM (
    SELECT unnest([coalesce(nullif(g.funder_display_name, ''), nullif(g.funder, ''), 'Unknown') FOR g IN grants])
        AS name
    FROM raw_works
)
GROUP BY name QUALIFY rank <= 10
