from __future__ import annotations

import math
import random

import pytest
from citeshelf.llm.license_templates import BASE_PHRASES, LicenseTemplate
from citeshelf.llm.licenses import MIN_STRIDE, scan_licenses
from tests.comparing import in_order, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, make_text, read_table_rows


def words_of(text: str | None) -> list[str]:
    return LicenseTemplate("", text or "").words


def collect_labels(scanned_df) -> list[list[str]]:
    return [
        sorted({match.label for match in row.matches})
        for row in scanned_df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_scan_matches_brute_force(documents, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{rank}" for rank in range(90)]
    weights = [1 / (1 + rank) for rank in range(90)]
    templates = [
        LicenseTemplate(f"t{n}", " ".join(rng.choices(vocabulary, weights, k=3 + n)))
        for n in range(20)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(200)))
        for _ in range(40)
    ]
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(0, len(words), MIN_STRIDE):
            for template in templates:
                template_words = set(template.words)
                overlap = len(
                    template_words & set(words[start : start + 2 * MIN_STRIDE])
                )
                if overlap >= math.ceil(round(threshold * len(template_words), 9)):
                    expected.append(
                        (doc_id, start, template.label, overlap / len(template_words))
                    )
    matches_df = scan_licenses(documents(texts), templates, threshold).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert (
        rows_of(matches_df, "doc_id", "block_start", "label", "containment")
        == sorted(expected)
        != []
    )


def test_notices_match_fuzzily_but_phrases_require_consecutive_words(documents):
    texts = [
        f"{make_text(0, 25)}\n# Permission is hereby granted, free of cost, to any person\n# obtaining a copy of this "
        "software and associated documentation\n# files, to deal in the Software without limits",
        "Lizenz mit under the Apache License, Version 2.0",
        "GNU Lesser General Public License, version 3",
        "Licensed under CC BY-NC 4.0.",
        "all seats are reserved for rights holders",
    ]
    assert collect_labels(scan_licenses(documents(texts))) == [
        ["mit"],
        ["apache-2"],
        ["lgpl"],
        ["cc-by-nc"],
        [],
    ]


def test_short_license_names_require_consecutive_words(documents):
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License."
    )
    texts = [
        "GNU General Public License, version 3. See section 2 of the manual",
        f"{notice} A lesser known fact",
        "The House of Commons debated creative accounting, the attribution of blame and the TV license.",
    ]
    assert collect_labels(scan_licenses(documents(texts))) == [
        ["gpl-3"],
        ["gnu", "gpl-3"],
        [],
    ]


def reference_digest(doc_id: int, text: str | None) -> tuple:
    words = words_of(text)
    phrases = [(phrase.words, phrase.label) for phrase in BASE_PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for ngram, label in phrases
        if words[i : i + len(ngram)] == ngram
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_edge_case_rows_and_empty_tables(documents, odd_documents):
    assert rows_of(scan_licenses(odd_documents)) == in_order(
        (doc_id, len(words_of(text)), []) for doc_id, text in EDGE_CASE_ROWS
    )
    assert scan_licenses(documents([])).isEmpty()
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(odd_documents, [LicenseTemplate("blank", "--")])
