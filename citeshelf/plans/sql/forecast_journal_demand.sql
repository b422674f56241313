-- uses: citation_edges
WITH yearly AS (
    SELECT issn_l, citing_year, count(*) AS n FROM citation_edges
    WHERE issn_l <> '' AND citing_year BETWEEN 2016 AND 2025 GROUP BY ALL
), series AS (
    SELECT issn_l, citing_year - 2026 AS x, coalesce(n, 0) AS y
    FROM (SELECT issn_l, unnest(range(2016, 2026)) AS citing_year FROM (SELECT DISTINCT issn_l FROM yearly))
    LEFT JOIN yearly USING (issn_l, citing_year)
)
SELECT issn_l, sum(y)::BIGINT AS citations_in_window, round(regr_slope(y, x), 4) + 0 AS slope,
       round(greatest(regr_intercept(y, x), 0), 4) AS forecast_2026
FROM series GROUP BY issn_l
