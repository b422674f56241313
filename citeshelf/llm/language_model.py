"""Distributed training and document scoring for the maximum-entropy language model.

A token's probability is the probability of its softmax path given the context, times the token's share of the path's
count. Counts are exact and cover all training tokens, so the count table grows with the corpus: the most frequent
tokens are broadcast and the long tail is looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named
from citeshelf.functions.numbers import coalesce_zero
from citeshelf.llm.batches import (
    SLICE_BYTES,
    distinct,
    map_partitions,
    lengths_to_offsets,
    vectorized,
)
from citeshelf.llm.documents import sanitize_text
from citeshelf.llm.maxent import (
    NUM_PATHS,
    BRANCHING_FACTOR,
    GradientAscent,
    Examples,
    Weights,
    hash_strings,
    compute_softmax_paths,
    tokenize,
)
from citeshelf.operators.joins import lookup_join
from citeshelf.sources.scratch import split_by_hash, materialize

SMOOTHING = 0.1
BROADCAST_TOKENS = 250_000
TABLE_BITS = 16
TRAINING_STEPS = 6


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on `n_tokens` tokens. `counts` holds `token` and `count` for the `n_types` distinct tokens.

    `frequent` is a broadcast copy of the highest counts. It lets those tokens skip the join and does not affect scores.
    """

    counts: DataFrame
    n_tokens: int
    n_types: int
    frequent: Broadcast[dict[str, int]]
    mass: Broadcast[np.ndarray]
    table: Broadcast[np.ndarray]


def train_language_model(
    documents: DataFrame,
    table_bits: int = TABLE_BITS,
    steps: int = TRAINING_STEPS,
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> LanguageModel:
    """Count all tokens and train a weight table of `2 ** table_bits` rows for one epoch.

    Texts are hash-partitioned into `steps` mini-batches. Within a step, all tasks use the same weights and their
    gradients are summed, so the model does not depend on partitioning or row order. Null text is treated as empty,
    duplicate rows count each time, long text is not truncated, other columns are ignored, and empty input produces a
    uniform model.
    """
    sc = documents.sparkSession.sparkContext
    texts = documents.select(sanitize_text().alias("text"))
    partial_counts = map_partitions(
        texts, _count_tokens, "token string, path int, count long", 4 * SLICE_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("token", "path").agg(F.sum("count").alias("count"))
    )
    paths, token_counts, type_counts = map(
        np.asarray,
        counts.groupBy("path").agg(F.sum("count"), F.count("*")).toArrow().columns,
    )
    # Reserve probability mass for an unseen token on every path.
    mass = sc.broadcast(
        np.bincount(paths, token_counts + SMOOTHING * type_counts, NUM_PATHS)
        + SMOOTHING
    )

    optimizer = GradientAscent(1 << table_bits)
    table = sc.broadcast(optimizer.table)
    for mini_batch in split_by_hash(texts, "text", steps):
        optimizer.step(*_aggregate_tallies(mini_batch, table, mass))
        table.unpersist()
        table = sc.broadcast(optimizer.table)
    frequent = sc.broadcast(_get_most_frequent_tokens(counts, broadcast_tokens))
    return LanguageModel(
        counts.drop("path"),
        int(token_counts.sum()),
        int(type_counts.sum()),
        frequent,
        mass,
        table,
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `score` and `unigram_score` for each row.

    Both scores are log10 probabilities of the whole text: `score` under the model and `unigram_score` under the
    smoothed counts alone. Every text has an end-of-text token, which is the only token of a null or empty text.
    Duplicate rows get the same result. Long text is not truncated, other columns are ignored, and empty input produces
    empty output.
    """
    frequent = model.frequent
    mass = model.mass
    table = model.table

    def score_batch(texts: pa.Array) -> list:
        examples = Examples.of(texts)
        tokens = examples.tokens
        words = examples.words.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(frequent.value.get, words, repeat(0)), np.int64, len(words)
        )[examples.word]
        log_prob_per_count = Weights(table.value, mass.value).log10_probabilities(
            examples
        ) - np.log10(mass.value[examples.path])
        offsets = lengths_to_offsets(tokens.sums((counts == 0).astype(np.int64)))
        rare_tokens = pa.LargeListArray.from_arrays(
            offsets, tokens.strings.filter(counts == 0)
        )
        return [
            tokens.counts,
            tokens.sums(log_prob_per_count),
            tokens.sums(np.log10(counts + SMOOTHING)),
            rare_tokens,
        ]

    partial_scores = vectorized(
        score_batch,
        "n_tokens long, per_count double, log_counts double, rare array<string>",
    )(sanitize_text())
    scored = documents.select("doc_id", partial_scores.alias("reading")).select(
        "doc_id", "reading.*"
    )
    scored = materialize(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )

    # Tokens missing from the broadcast were scored as unseen. Correct those found in the full count table.
    known_rare_tokens = lookup_join(
        scored.select("row", F.explode("rare").alias("token")),
        model.counts.hint("merge"),
        "token",
    )
    gain = F.log10(F.col("count") + SMOOTHING) - math.log10(SMOOTHING)
    corrections = known_rare_tokens.groupBy("row").agg(
        F.count("*").alias("n_seen"), F.sum(gain).alias("gain")
    )
    log_counts = F.col("log_counts") + coalesce_zero("gain")
    scores = named(
        n_known=F.col("n_tokens") - F.col("n_rare") + coalesce_zero("n_seen"),
        score=log_counts + F.col("per_count"),
        unigram_score=log_counts
        - F.col("n_tokens")
        * math.log10(model.n_tokens + SMOOTHING * (model.n_types + 1)),
    )
    return scored.join(corrections, "row", "left").select("doc_id", "n_tokens", *scores)


def _count_tokens(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
    for (texts,) in batches:
        words, word_indices = distinct(tokenize(texts).strings)
        yield [
            words,
            compute_softmax_paths(words, hash_strings(words)),
            np.bincount(word_indices),
        ]


def _get_most_frequent_tokens(counts: DataFrame, limit: int) -> dict[str, int]:
    """Return counts for at most `limit` tokens, taking whole log2 frequency buckets in descending order."""
    buckets = counts.groupBy(F.floor(F.log2("count"))).agg(F.min("count"), F.count("*"))
    running_total, min_count = 0, math.inf
    for _, bucket_min, bucket_size in sorted(buckets.collect(), reverse=True):
        running_total += bucket_size
        if running_total <= limit:
            min_count = bucket_min
    return dict(
        zip(
            *counts.filter(F.col("count") >= min_count)
            .select("token", "count")
            .toArrow()
            .to_pydict()
            .values()
        )
    )


def _aggregate_tallies(
    texts: DataFrame, table: Broadcast[np.ndarray], mass: Broadcast[np.ndarray]
) -> list[np.ndarray]:
    """Return the active weight rows and their `Weights.tallies` summed across tasks, bounded by the table size."""

    def aggregate_partition(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        observed, expected = Weights(table.value, mass.value).tallies(
            Examples.of(batch) for (batch,) in batches
        )
        active_rows = np.flatnonzero(observed.any(axis=1))
        yield [
            active_rows,
            *np.hstack([observed[active_rows], expected[active_rows]]).T.astype(
                np.float32, order="C"
            ),
        ]

    count_columns = [
        f"{kind}{column}"
        for kind in ("observed", "expected")
        for column in range(BRANCHING_FACTOR)
    ]
    partial_counts = map_partitions(
        texts,
        aggregate_partition,
        ", ".join(["row long", *(f"{name} float" for name in count_columns)]),
    )
    rows, *sums = (
        partial_counts.groupBy("row")
        .agg(*[F.sum(name).cast("float") for name in count_columns])
        .toArrow()
        .columns
    )
    return [np.asarray(rows), *np.hsplit(np.column_stack(sums), 2)]
