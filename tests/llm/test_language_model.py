from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from citeshelf.llm import maxent
from citeshelf.llm.language_model import score_documents, train_language_model
from citeshelf.llm.maxent import FEATURES, HASH_MULTIPLIER, NUM_PATHS, Examples, Weights
from tests.comparing import in_order, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, tokenize_ascii, make_text, read_table_rows


def reference_unigram_scores(
    training_texts: list[str | None], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*tokenize_ascii(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, [counts[token] for token in [*tokenize_ascii(text), None]])
        for doc_id, text in rows
    ]
    return in_order(
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((count + 0.1) / smoothed_total) for count in freqs),
        )
        for doc_id, freqs in counts_by_doc
    )


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


@pytest.fixture(scope="module")
def echo_model(documents):
    """Train a model on trigrams whose first word determines the last."""
    rng = random.Random(0)
    trigrams = [
        f"open{n} x{rng.randrange(400)} close{n}"
        for n in rng.choices(range(9), k=16_000)
    ]
    texts = [" ".join(trigrams[start::400]) for start in range(400)]
    return train_language_model(documents(texts).repartition(3), table_bits=14)


def test_skip_gram_features_capture_context_across_unknown_word(documents, echo_model):
    correct, incorrect = sorted(
        score_documents(
            documents(["open3 new close3", "open3 new close4"]), echo_model
        ).collect()
    )
    assert (
        abs(correct.unigram_score - incorrect.unigram_score)
        < 0.1
        < 1
        < correct.score - incorrect.score
    )


def test_path_and_token_probabilities_sum_to_one(echo_model):
    examples = Examples.of(pa.array(["open1 x7"]))
    weights = Weights(echo_model.table.value, echo_model.mass.value)
    for context in examples.contexts.T:
        all_paths = replace(
            examples,
            path=np.arange(NUM_PATHS),
            contexts=np.tile(context[:, None], NUM_PATHS),
        )
        assert (10 ** weights.log10_probabilities(all_paths)).sum() == pytest.approx(
            1, abs=1e-4
        )

    residual_mass = echo_model.mass.value.reshape([16] * 4).copy()
    for token, count in echo_model.counts.collect():
        residual_mass[get_token_path(token)] -= count + 0.1
    assert set(residual_mass.ravel().round(6)) == {0.1}


def hashed(token: str) -> int:
    return xxhash.xxh64_intdigest(token.encode())


def get_token_path(token: str) -> tuple[int, ...]:
    return (
        hashed(token[-1:]) % 16,
        hashed(token[-2:]) % 16,
        *divmod(hashed(token) % 256, 16),
    )


def reference_score_and_features(
    text: str, counts: Counter, table: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the text's score and the observed and expected feature counts for each weight."""
    mass = np.full([16] * 4, 0.1)
    for token, count in counts.items():
        mass[get_token_path(token)] += count + 0.1
    tokens = [*tokenize_ascii(text), "\n"]
    score = 0
    observed = np.zeros(table.shape)
    expected = np.zeros(table.shape)
    for i, token in enumerate(tokens):
        contexts, path = [], get_token_path(token)
        for context, distances in enumerate(FEATURES, start=1):
            for distance in distances:
                context = (
                    context + (hashed(tokens[i - distance]) if i >= distance else 0)
                ) * HASH_MULTIPLIER
            contexts.append(context)
        for level, target in enumerate(path):
            node_id = int("".join(f"{digit:x}" for digit in (1, *path[:level])), 16)
            rows = [
                (context + node_id) * HASH_MULTIPLIER % 2**64 * len(table) >> 64
                for context in contexts
            ]
            odds = mass[path[:level]].reshape(16, -1).sum(axis=1) * np.exp(
                table[rows].sum(axis=0)
            )
            score += math.log10(odds[target] / odds.sum())
            for row in rows:
                observed[row, target] += 1
                expected[row] += odds / odds.sum()
        score += math.log10((counts[token] + 0.1) / mass[path])
    return score, observed, expected


def test_gradient_step_and_scores_match_reference(documents):
    texts = [make_text(seed, 80) for seed in range(12)]
    eval_texts = [make_text(0, 80), make_text(99, 50), ""]
    counts = Counter(token for text in texts for token in [*tokenize_ascii(text), "\n"])
    _, observed, expected = map(
        sum,
        zip(
            *(
                reference_score_and_features(text, counts, np.zeros((1024, 16)))
                for text in texts
            )
        ),
    )
    table = (
        maxent.STEP_SIZE
        * (observed - expected)
        / (maxent.PRIOR_CURVATURE + (observed + expected) / 2)
    )
    model = train_language_model(
        documents(texts).repartition(3), table_bits=10, steps=1
    )
    assert np.allclose(model.table.value, table, atol=1e-5)
    scores = [
        score
        for _, score in rows_of(
            score_documents(documents(eval_texts), model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        [reference_score_and_features(text, counts, table)[0] for text in eval_texts],
        rel=1e-5,
    )


def test_weights_do_not_depend_on_partitioning(documents, sample_folder):
    docs = documents(read_table_rows(sample_folder, "documents", "doc_id", "text"))
    single_partition, multi_partition = (
        train_language_model(docs.repartition(n), table_bits=12, steps=3).table.value
        for n in (1, 16)
    )
    assert (
        np.abs(single_partition - multi_partition).max()
        < 1e-3
        < 0.1
        < np.abs(single_partition).max()
    )


def test_edge_case_scores_do_not_depend_on_vocabulary_broadcast_limit(odd_documents):
    docs = odd_documents.sortWithinPartitions("doc_id", "text").checkpoint()
    models = [
        train_language_model(docs, table_bits=12, steps=2, broadcast_tokens=limit)
        for limit in (0, 10**6)
    ]
    joined_df, broadcast_df = (score_documents(docs, model) for model in models)
    assert_close(
        rows_of(joined_df.drop("score")),
        reference_unigram_scores([text for _, text in EDGE_CASE_ROWS], EDGE_CASE_ROWS),
    )
    assert_close(
        rows_of(joined_df.drop("unigram_score")),
        rows_of(broadcast_df.drop("unigram_score")),
    )
    assert all(-math.inf < row.score < 0 for row in joined_df.collect())


def test_empty_tables(documents):
    model = train_language_model(documents([]), table_bits=8)
    assert score_documents(documents([]), model).isEmpty()
    (row,) = score_documents(documents(["never seen"]), model).collect()
    assert (row.n_tokens, row.n_known, round(row.unigram_score, 9)) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
