-- The stored works after the refreshed records have been merged in.
-- uses: latest_works flatten_works
SELECT *, CASE WHEN was_stored THEN 'unchanged' WHEN bool_or(was_stored) OVER (PARTITION BY id) THEN 'updated'
               ELSE 'inserted' END AS action
FROM (
    SELECT *, true AS was_stored FROM latest_works
    UNION ALL BY NAME
    SELECT *, false AS was_stored FROM flatten_works WHERE n_home_authorships > 0
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC, was_stored DESC) = 1
