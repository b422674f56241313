-- Each ISSN of a proper journal, with the journal's name and whole list of ISSNs.
-- uses: proper_journals
SELECT unnest(string_split(issn_ls, '; ')) AS issn_l, issn_ls, name FROM proper_journals
