SELECT cited_id, cited_id IN (SELECT id FROM referenced_works) AS already_known
FROM (SELECT unnest(r.referenced_works) AS cited_id FROM raw_works r
      EXCEPT SELECT unnest(w.referenced_works) FROM works w)
WHERE cited_id <> ''
