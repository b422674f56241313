from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash
from citeshelf.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    near_pairs,
)
from tests.comparing import in_order, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, tokenize_ascii, read_table_rows


def reference_simhash(text: str | None) -> int:
    words = tokenize_ascii(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = {value: {value} for _, value in fingerprints}
    for a, b in itertools.combinations(list(clusters), 2):
        if (a ^ b).bit_count() <= 2:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in clusters[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(
    ("max_distance", "crowded"),
    [(0, 512), (1, 0), (2, 512), (2, 20), (3, 40), (5, 512)],
)
def test_index_finds_all_pairs_in_sparse_and_dense_buckets(
    frame, max_distance, crowded
):
    rng = random.Random(0)
    centres = (
        [0] * 300 + [2**64 - 1] * 60 + [rng.getrandbits(64) for _ in range(10)] * 8
    )
    bits = [*range(5), *range(28, 36), *range(59, 64)]
    values = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        )
        for centre in centres
    }
    expected = [
        (a, b)
        for a in values
        for b in values
        if b < a and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = frame("fingerprint long", [(value,) for value in values])
    assert rows_of(near_pairs(fingerprints_df, max_distance, crowded)) == sorted(
        expected
    )


def test_edge_case_rows_and_empty_tables(documents, odd_documents):
    expected = brute_force_clusters(EDGE_CASE_ROWS)
    assert rows_of(find_near_duplicate_groups(odd_documents)) == in_order(
        (doc_id, to_signed_int64(value), cluster_id)
        for doc_id, value, cluster_id in expected
    )
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert [doc_id for (doc_id,) in rows_of(deduped_df, "doc_id")] == [
        None,
        -8,
        1,
        4,
        5,
        7,
        7,
        9,
        2**62,
    ]
    assert find_near_duplicate_groups(documents([])).isEmpty()
