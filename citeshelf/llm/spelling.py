"""Group rare spelling variants under frequent words at edit distance 1.

Words of two adjacent lengths form a sorted candidate block, which `sorted_scan` searches. A block too large for one
task is split by edit position: words that differ in their second half share the first half, and vice versa. Splitting
repeats until every block is small, so even a stem shared by a third of all words causes no missed pairs or task skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named, struct_of
from citeshelf.functions.numbers import coalesce_zero
from citeshelf.llm.batches import map_partitions
from citeshelf.llm.documents import ascii_lower, materialize_for_join, sanitize_text
from citeshelf.llm.sorted_scan import SortedLists
from citeshelf.operators.graphs import find_terminal_nodes
from citeshelf.operators.joins import union_tables
from citeshelf.sources.scratch import materialize

WORD = r"[A-Za-z\u00C0-\u00FF]+"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5
MAX_BLOCK_CHARS = 100_000


def extract_word_occurrences(documents: DataFrame, pattern: str = WORD) -> DataFrame:
    """Return `doc_id` and `word` for each run of Latin-1 letters in the full text, with A-Z lowercased.

    Null or empty texts produce no rows, duplicate rows produce duplicate occurrences, and other columns are ignored.
    """
    words = F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(pattern), 0)
    return documents.select("doc_id", F.explode(words).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return `word` and its count `n` for words with at least `min_length` code points and `min_count` occurrences."""
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    dominance: float = DOMINANCE_RATIO,
    list_letters: int = MAX_BLOCK_CHARS,
) -> DataFrame:
    """Map `count_words` output to canonical forms, returning `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution. `form` is the most
    frequent neighbour (lexicographically smallest on ties) if it is at least `dominance` times as frequent as the
    word, and null otherwise. `root` is found by following forms transitively, and is the word itself if it has no
    form. Other columns are ignored, and an empty vocabulary returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, so the dominance must exceed 1."
        )
    vocabulary = materialize(vocabulary.select("word", "n"))
    edges = F.stack(F.lit(2), "word", "other", "other_n", "other", "word", "n").alias(
        "word", "other", "other_n"
    )
    top_neighbour = F.min_by("other", F.struct(-F.col("other_n"), "other"))
    neighbours = (
        find_similar_word_pairs(vocabulary, list_letters).select(edges).groupBy("word")
    )
    neighbour_stats = neighbours.agg(
        *named(n_near=F.count("*"), best=top_neighbour, best_n=F.max("other_n"))
    )

    is_variant = F.col("best_n") >= dominance * F.col("n")
    form_columns = named(
        form=F.when(is_variant, F.col("best")),
        form_n=F.when(is_variant, F.col("best_n")),
    )
    forms = materialize(
        vocabulary.join(neighbour_stats, "word", "left").select(
            "word", "n", "n_near", *form_columns
        )
    )
    roots = find_terminal_nodes(
        forms.dropna(subset="form").select(*named(node="word", next="form"))
    ).toDF("word", "end")
    output_columns = named(
        root=F.coalesce("end", "word"),
        n="n",
        n_near=coalesce_zero("n_near"),
        form_n="form_n",
    )
    return forms.join(roots, "word", "left").select("word", "form", *output_columns)


def find_similar_word_pairs(
    vocabulary: DataFrame, list_letters: int = MAX_BLOCK_CHARS
) -> DataFrame:
    """Return `word`, `n`, `other` and `other_n` once per pair at edit distance 1. Scans the input several times."""
    infix = F.substring(
        "word",
        F.col("start") + 1,
        F.length("word") - F.col("shorter") + F.col("end") - F.col("start"),
    )
    entries = (
        _build_candidate_blocks(vocabulary, list_letters)
        .repartition("list")
        .withColumn("rest", infix)
    )
    ordered = entries.select(
        "list", "rest", "word", "n", "shorter", "end"
    ).sortWithinPartitions("list", "rest")
    pairs = map_partitions(
        ordered,
        _scan_blocks,
        "word string, n long, shorter int, end int, other string, other_n long",
    )

    # A pair can appear in several blocks. Keep it only in the block for its shorter length and first mismatch.
    matches_length = F.least(F.length("word"), F.length("other")) == F.col("shorter")
    matches_position = (F.col("end") == F.col("shorter")) | (
        F.left("word", "end") != F.left("other", "end")
    )
    return pairs.filter(matches_length & matches_position).drop("shorter", "end")


def _build_candidate_blocks(vocabulary: DataFrame, list_letters: int) -> DataFrame:
    """Return one row per word and candidate block, with the blocking key in `list`.

    Words in a block have length `shorter` or `shorter + 1`, and share their first `start` and last `shorter - end`
    characters. The size of a block with one variable position is bounded by the square of the alphabet size.
    """
    shorter, start, end = map(F.col, ("shorter", "start", "end"))
    block_key = F.concat_ws(
        ":", shorter, start, F.left("word", start), F.right("word", shorter - end)
    )
    middle = F.shiftright(start + end, 1)
    halves = F.inline(
        F.array(struct_of(start=start, end=middle), struct_of(start=middle, end=end))
    )

    lengths = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias(
        "shorter"
    )
    entries = vocabulary.select("word", "n", lengths).withColumns(
        {"start": F.lit(0), "end": shorter}
    )
    final_blocks = []
    while not final_blocks or not entries.isEmpty():
        entries = entries.withColumn("list", block_key)
        sizes = entries.groupBy("list").agg(
            *named(words=F.count("*"), places=F.max(end - start))
        )
        oversized = sizes.filter(
            (F.least("words", "places") > 1)
            & (F.col("words") * F.col("places") > list_letters)
        )
        oversized = materialize_for_join(oversized.select("list"))
        final_blocks.append(entries.join(oversized, "list", "left_anti"))
        entries = materialize(
            entries.join(oversized, "list", "left_semi").select(
                "word", "n", "shorter", halves
            )
        )
    return union_tables(final_blocks)


def _scan_blocks(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
    for block_keys, infixes, words, counts, *bounds in _rebatch_by_block(batches):
        is_block_start = np.append(
            True,
            pc.not_equal(block_keys[1:], block_keys[:-1]).to_numpy(
                zero_copy_only=False
            ),
        )
        left, right = SortedLists(infixes, is_block_start).near_pairs()
        yield [
            *(column.take(left) for column in (words, counts, *bounds)),
            words.take(right),
            counts.take(right),
        ]


def _rebatch_by_block(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
    """Rebatch rows so that batches split only where the blocking key (the first column) changes."""
    buffered: list[pa.Array] = []
    for batch in batches:
        columns = (
            [pa.concat_arrays(parts) for parts in zip(buffered, batch)]
            if buffered
            else batch
        )
        last_block_start = columns[0].index(columns[0][-1]).as_py()
        if last_block_start:
            yield [column[:last_block_start] for column in columns]
        buffered = [column[last_block_start:] for column in columns]
    if buffered:
        yield buffered
