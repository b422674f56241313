-- Every nested record with its open-access bucket and its candidate venue labels, best first.
SELECT *, CASE WHEN open_access.is_oa THEN coalesce(nullif(open_access.oa_status, ''), 'green')
    ELSE 'closed' END AS oa_name,
       [
           nullif(host_venue.display_name, ''),
           nullif(primary_location.source.display_name, ''),
           left(nullif(string_split(primary_location.source.id, '/')[-1], ''), 25),
           'ISSN:' || nullif(issn[1], ''),
           'Topic:' || left(nullif(concepts[1].display_name, ''), 20),
           'Unknown Journal'
       ] AS labels,
       [label FOR label IN labels IF label IS NOT NULL][1] AS venue
FROM raw_works
