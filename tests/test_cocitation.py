"""Tests that journal co-citation counts match a brute-force count without shuffling every pair."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from citeshelf.operators import cooccurrence
from citeshelf.operators.journal_graphs import cocited_journals
from tests.comparing import rows_of
from tests.costs import measured


def brute_force_cocitations(
    journal_sets: list[set[str]], n: int, min_shared: int
) -> list[tuple]:
    work_counts = Counter(journal for cited in journal_sets for journal in cited)
    neighbors = defaultdict(list)
    for (a, b), shared in Counter(
        pair for cited in journal_sets for pair in permutations(cited, 2)
    ).items():
        if shared >= min_shared:
            neighbors[a].append(
                (b, shared, shared / (work_counts[a] + work_counts[b] - shared))
            )
    top_n = {
        a: sorted(rows, key=lambda row: (-row[2], row[0]))[:n]
        for a, rows in neighbors.items()
    }
    return sorted(
        (a, rank, *row)
        for a, rows in top_n.items()
        for rank, row in enumerate(rows, start=1)
    )


@pytest.mark.parametrize(("n", "min_shared", "blocks"), [(10, 2, 16), (2, 1, 2)])
def test_cocitation_ranking_matches_brute_force_including_ties(
    frame, monkeypatch, n, min_shared, blocks
):
    monkeypatch.setattr(cooccurrence, "MIN_BLOCKS", blocks)
    rng = random.Random(0)
    journals = [f"{letter}{number}" for letter in "aZé🙂" for number in range(30)]
    journal_sets = [
        set(rng.choices(journals, range(1, 121), k=size))
        for size in [1, 2, 3, 8] * 40 + [300, 300]
    ]
    rows = [
        (f"W{i}", journal)
        for i, cited in enumerate(journal_sets)
        for journal in [*cited, *cited, "", None]
    ]
    result_df = cocited_journals(frame("id string, issn_l string", rows), n, min_shared)
    assert rows_of(result_df) == brute_force_cocitations(journal_sets, n, min_shared)


def test_long_reference_lists_do_not_shuffle_all_pairs(spark, frame):
    n_journals = 2000
    cited_df = frame(
        "id string, issn_l string",
        [(work_id, f"{i:04d}") for work_id in "AB" for i in range(n_journals)],
    )
    with measured(spark) as metrics:
        result = rows_of(cocited_journals(cited_df, 1, 2))
    assert result == [
        (f"{i:04d}", 1, "0000" if i else "0001", 2, 1.0) for i in range(n_journals)
    ]
    assert metrics.rows_shuffled < 50 * n_journals
