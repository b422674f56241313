"""Tests for grouping spelling variants. The misspellings are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from citeshelf.llm import spelling
from citeshelf.llm.spelling import count_words, group_variants, extract_word_occurrences
from tests.comparing import rows_of
from tests.llm.texts import EDGE_CASE_ROWS, read_table_rows
from tests.llm.variants import brute_force_variants


@pytest.fixture
def vocabulary(frame):
    return lambda counts: frame("word string, n long", list(counts.items()))


def count_frequent_words(texts: list[str | None]) -> dict[str, int]:
    counts = Counter(
        re.findall(
            "[a-z\u00c0-\u00ff]{6,}",
            " ".join(filter(None, texts)).encode().lower().decode(),
        )
    )
    return {word: n for word, n in counts.items() if n >= 5}


def test_variants_resolve_transitively_with_lexicographic_tie_break(vocabulary):
    counts = {
        "receive": 125,
        "recieve": 9,
        "recive": 25,
        "recivé": 5,
        "deceive": 125,
        "beceive": 25,
        "revive": 6,
    }
    assert rows_of(group_variants(vocabulary(counts))) == [
        ("beceive", "deceive", "deceive", 25, 2, 125),
        ("deceive", None, "deceive", 125, 2, None),
        ("receive", None, "receive", 125, 3, None),
        ("recieve", None, "recieve", 9, 1, None),
        ("recive", "receive", "receive", 25, 4, 125),
        ("recivé", "recive", "receive", 5, 1, 25),
        ("revive", None, "revive", 6, 1, None),
    ]


@pytest.mark.parametrize("list_letters", [1, 300, 10**6])
def test_variants_match_brute_force_for_any_block_size(
    vocabulary, configure, list_letters
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    rng = random.Random(list_letters)
    counts = {
        "".join(rng.choices("aab🙂", k=rng.randrange(10))): 3 ** rng.randrange(9)
        for _ in range(2500)
    }
    assert rows_of(
        group_variants(vocabulary(counts), list_letters=list_letters)
    ) == brute_force_variants(counts)


def test_common_prefix_does_not_create_oversized_blocks(vocabulary):
    counts = {
        "international" + "".join(suffix): 5 for suffix in product("abcdefgh", repeat=4)
    }
    blocks_df = spelling._build_candidate_blocks(vocabulary(counts), list_letters=500)
    assert blocks_df.groupBy("list").count().agg(F.max("count")).first()[0] <= 500


def test_compares_very_long_words_in_full(vocabulary):
    stem = "ab" * 20_000
    variants_df = group_variants(
        vocabulary({f"x{stem}y": 50, f"{stem}y": 5, f"z{stem}z": 5}), list_letters=5000
    )
    assert rows_of(variants_df, "n", "n_near", "form_n") == [
        (5, 0, None),
        (5, 1, 50),
        (50, 1, None),
    ]


def test_edge_case_rows_and_empty_tables(documents, odd_documents):
    def collect_variants(df) -> list[tuple]:
        return rows_of(
            group_variants(
                count_words(extract_word_occurrences(df)).withColumn(
                    "list", F.lit("theirs")
                )
            )
        )

    assert (
        collect_variants(odd_documents)
        == brute_force_variants(
            count_frequent_words([text for _, text in EDGE_CASE_ROWS])
        )
        != []
    )
    assert collect_variants(documents([])) == []
    with pytest.raises(ValueError, match="dominance"):
        group_variants(
            count_words(extract_word_occurrences(odd_documents)), dominance=1
        )
