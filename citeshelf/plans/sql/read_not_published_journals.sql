-- uses: proper_journals
SELECT row_number() OVER (ORDER BY citations_total DESC, issn_ls) AS rank,
       source_name, issn_ls, publishers, works_total, citations_total
FROM proper_journals WHERE citations_total >= 20 AND 50 * works_total <= citations_total
