-- uses: page_records ingest_work_pages stream_journal_metadata usable_aliases
WITH seen AS (
    SELECT id, retrieved_at, issn_l, is_oa, publication_year, NULL::DECIMAL(18, 2) AS charge FROM works
    UNION ALL
    SELECT id, retrieved_at, primary_location.source.issn_l, open_access.is_oa, publication_year, apc_list.value_usd
    FROM raw_works
    WHERE list_has_any(
        flatten([[i.id FOR i IN a.institutions] FOR a IN authorships]),
        ['https://catalog.example/I1', 'https://catalog.example/I2']
    )
    UNION ALL
    SELECT id, w.retrieved_at, issn_l, is_oa, publication_year, (record ->> '$.apc_list.value_usd')::DECIMAL(18, 2)
    FROM ingest_work_pages w JOIN page_records USING (page_id, pos) WHERE n_home_authorships > 0
), priced AS (
    SELECT issn_l, is_oa, publication_year, first_value(charge) OVER (
        PARTITION BY id, issn_l ORDER BY charge IS NULL, retrieved_at DESC, charge DESC
    ) AS price
    FROM seen
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY retrieved_at DESC, charge DESC, is_oa DESC, publication_year DESC, issn_l DESC
    ) = 1
)
SELECT coalesce(canonical, nullif(m.publisher, '')) AS publisher, publication_year AS year, count(*) AS n_open_works,
       count(*) FILTER (price > 0) AS n_charged, count(*) FILTER (price IS NULL) AS n_unknown,
       coalesce(sum(price) FILTER (price > 0), 0)::DECIMAL(28, 2) AS charges_usd
FROM priced
LEFT JOIN stream_journal_metadata m USING (issn_l)
LEFT JOIN usable_aliases a ON a.publisher = m.publisher
WHERE is_oa GROUP BY 1, 2
