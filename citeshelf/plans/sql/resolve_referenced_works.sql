-- uses: latest_catalog
SELECT id, issn_l, source_name, publication_year
FROM latest_catalog WHERE id IN (SELECT unnest(w.referenced_works) FROM works w)
