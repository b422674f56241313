from __future__ import annotations

import random
import re
from itertools import groupby, product

import pytest
from citeshelf.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from citeshelf.operators import joins
from tests.comparing import in_order, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, PLAIN_TEXT, make_text, read_table_rows


@pytest.fixture
def items(frame):
    return lambda rows: frame("item_id long, text string", list(rows))


def find_all_alignments(doc_words: list[str], item_words: list[str]) -> list[tuple]:
    """Return the start word index, length and substitution count of each overlap."""
    window, covered, matched = min(len(item_words), 13), set(), set()
    for doc_start, item_start in product(
        range(len(doc_words) - window + 1), range(len(item_words) - window + 1)
    ):
        window_matches = {
            doc_start + i
            for i in range(window)
            if doc_words[doc_start + i] == item_words[item_start + i]
        }
        if window - len(window_matches) <= 2 * window // 13:
            covered.update(range(doc_start, doc_start + window))
            matched |= window_matches
    spans = [
        list(span)
        for is_covered, span in groupby(range(len(doc_words)), covered.__contains__)
        if is_covered
    ]
    return [(span[0], len(span), len(set(span) - matched)) for span in spans]


@pytest.mark.parametrize("broadcast_rows", [0, 10**6], ids=["shuffled", "broadcast"])
def test_seeded_search_matches_brute_force_alignment(
    documents, items, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    benchmark = [
        ["e"],
        ["f", "g"],
        [*"hih"],
        *(rng.choices("abcd", k=size) for size in (*range(4, 15), 25, 140)),
    ]
    texts = []
    for _ in range(120):
        item = rng.choice(benchmark)
        noisy_excerpt = [
            "x" if rng.random() < 0.12 else word
            for word in item[rng.choice([0, 0, 3]) :]
        ]
        prefix, suffix = (
            rng.choices("abcd", k=rng.choice([0, 0, 9, 44])) for _ in range(2)
        )
        texts.append([*prefix, *noisy_excerpt, *suffix])
    expected = [
        (
            doc_id,
            sorted(
                (*span, n)
                for n, item in enumerate(benchmark)
                for span in find_all_alignments(text, item)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    result_df = find_contamination(
        documents(map(" ".join, texts)), items(enumerate(map(" ".join, benchmark)))
    )
    assert rows_of(result_df) == expected
    assert 30 < sum(bool(overlaps) for _, overlaps in expected) < len(texts)


def test_detects_short_benchmark_items(documents, items):
    seven_word_text = make_text(1, 7)
    twelve_words = make_text(2, 12).split()
    texts = [
        f"{make_text(3, 5)} {seven_word_text}",
        " ".join([*twelve_words[:6], "changed", *twelve_words[7:]]),
        " ".join(twelve_words[:10]),
    ]
    result_df = find_contamination(
        documents(texts), items([(7, seven_word_text), (12, " ".join(twelve_words))])
    )
    assert rows_of(result_df) == [(0, [(5, 7, 0, 7)]), (1, [(0, 12, 1, 12)]), (2, [])]


def test_long_repetitive_text_yields_single_overlap(documents, items):
    result_df = find_contamination(documents(["0 " * 400_000]), items([(1, "0 " * 59)]))
    assert rows_of(result_df) == [(0, [(0, 400_000, 0, 1)])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(mask_families=(("111111",),))


def test_handles_edge_case_rows_and_empty_input(documents, odd_documents, items):
    uppercase_excerpt = ", ".join(PLAIN_TEXT.upper().split()[20:40])
    benchmark_df = items(
        [
            (1, None),
            (2, ""),
            (3, "word"),
            (None, uppercase_excerpt),
            (None, uppercase_excerpt),
            (4, make_text(3, 40)),
        ]
    )
    overlaps = {
        PLAIN_TEXT: [(20, 20, 0, None)],
        make_text(3, 40): [(0, 40, 0, 4)],
        "Word": [(0, 1, 0, 3)],
    }
    assert rows_of(find_contamination(odd_documents, benchmark_df)) == in_order(
        (doc_id, overlaps.get(text, [])) for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows_of(drop_contaminated(odd_documents, benchmark_df)) == [
        row for row in rows_of(odd_documents) if row[1] not in overlaps
    ]
    assert drop_contaminated(odd_documents, items([])).count() == len(EDGE_CASE_ROWS)
    assert find_contamination(documents([]), benchmark_df).isEmpty()
