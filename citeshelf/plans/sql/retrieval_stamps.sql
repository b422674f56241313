SELECT *, timezone('UTC', works_retrieved_at)::DATE = timezone('UTC', referenced_works_retrieved_at)::DATE AS same_day
FROM (
    SELECT (SELECT max(retrieved_at) FROM works) AS works_retrieved_at,
           (SELECT max(retrieved_at) FROM referenced_works) AS referenced_works_retrieved_at
)
