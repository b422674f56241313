"""A maximum-entropy next-token model with feature hashing and a hierarchical softmax over the full vocabulary.

A token is predicted by four softmaxes: its class by last letter, its subclass by last two letters, its group by hash,
and the token itself within that group. Each branch uses the log of its training count as a bias. Each context
feature, built from the hashes of the preceding tokens, adds a row of the weight table to each softmax. At the last
level a token's hash determines its column, so all tokens are handled the same way regardless of frequency. Tokens
whose columns collide share weights but not biases, and the softmax is normalised exactly over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from citeshelf.llm.batches import Tokens, distinct

BRANCHING_FACTOR = 16
TREE_DEPTH = 4
NUM_PATHS = BRANCHING_FACTOR**TREE_DEPTH

# Distances to the preceding tokens that make up each feature: bigram, trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))

STEP_SIZE = 0.5
PRIOR_CURVATURE = 4.0
BATCH_TOKENS = 1 << 16

HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase A-Z, split on ASCII whitespace and append an end-of-text token."""
    return Tokens.of(pc.ascii_lower(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(strings))


def compute_softmax_paths(words: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Encode each word's column in the four softmaxes as the digits of a base-BRANCHING_FACTOR integer."""
    path = np.zeros(len(words), np.uint64)
    for suffix_length in (1, 2):
        suffixes, suffix_indices = distinct(
            pc.utf8_slice_codeunits(words, -suffix_length)
        )
        path = (
            path * BRANCHING_FACTOR
            + (hash_strings(suffixes) % BRANCHING_FACTOR)[suffix_indices]
        )
    return (path * BRANCHING_FACTOR**2 + hashes % BRANCHING_FACTOR**2).astype(np.int32)


@dataclass(frozen=True)
class Examples:
    """One example per token: its index `word` into the distinct `words`, its softmax `path` and hashed `contexts`."""

    tokens: Tokens
    words: pa.Array
    word: np.ndarray
    path: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Examples:
        tokens = tokenize(texts)
        words, word_indices = distinct(tokens.strings)
        hashes = hash_strings(words)
        token_hashes = hashes[word_indices]
        position = np.arange(len(word_indices)) - tokens.bounds[tokens.owners]
        contexts = np.empty((len(FEATURES), len(word_indices)), np.uint64)
        for i, distances in enumerate(FEATURES):
            contexts[i] = i + 1
            for distance in distances:
                contexts[i] = (
                    contexts[i]
                    + np.roll(token_hashes, distance) * (position >= distance)
                ) * HASH_MULTIPLIER
        return cls(
            tokens,
            words,
            word_indices,
            compute_softmax_paths(words, hashes)[word_indices],
            contexts,
        )


class Weights:
    """The weight table plus biases from each path's smoothed count (`mass`). All-zero weights give a unigram model."""

    def __init__(self, table: np.ndarray, mass: np.ndarray) -> None:
        self.table = table
        self._shift = np.uint64(65 - len(table).bit_length())
        counts = [
            mass.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1).sum(axis=2)
            for level in range(TREE_DEPTH)
        ]
        self._biases = [
            np.log(count / count.sum(axis=1, keepdims=True)).astype(np.float32)
            for count in counts
        ]

    def _softmaxes(
        self, examples: Examples
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the batch slice, weight row indices, probabilities and targets for each token batch and tree level."""
        for start in range(0, len(examples.path), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            for level, biases in enumerate(self._biases):
                parents, targets = np.divmod(
                    examples.path[batch]
                    // BRANCHING_FACTOR ** (TREE_DEPTH - 1 - level),
                    BRANCHING_FACTOR,
                )
                node_ids = (BRANCHING_FACTOR**level + parents).astype(np.uint64)
                rows = (
                    (examples.contexts[:, batch] + node_ids) * HASH_MULTIPLIER
                    >> self._shift
                ).view(np.int64)
                logits = biases.take(parents, axis=0)
                for feature_rows in rows:
                    logits += self.table.take(feature_rows, axis=0)
                probabilities = np.exp(logits, out=logits)
                probabilities /= np.einsum("ij->i", probabilities)[:, None]
                yield batch, rows, probabilities, targets

    def log10_probabilities(self, examples: Examples) -> np.ndarray:
        """Return the log10 probability of each token's path given its context."""
        log_probs = np.zeros(len(examples.path))
        for batch, _, probabilities, targets in self._softmaxes(examples):
            log_probs[batch] += np.log10(
                probabilities[np.arange(len(targets)), targets]
            )
        return log_probs

    def tallies(self, batches: Iterator[Examples]) -> tuple[np.ndarray, np.ndarray]:
        """Return observed and expected feature counts per weight. Their difference is the log-likelihood gradient."""
        observed = np.zeros(self.table.size)
        expected = np.zeros(self.table.shape)
        for examples in batches:
            # View column pairs as complex numbers to accumulate two columns at a time.
            pair_sums = np.zeros((BRANCHING_FACTOR // 2, len(self.table)), np.complex64)
            for _, rows, probabilities, targets in self._softmaxes(examples):
                np.add.at(observed, (rows * BRANCHING_FACTOR + targets).ravel(), 1.0)
                for sums, column in zip(
                    pair_sums, np.ascontiguousarray(probabilities.view(np.complex64).T)
                ):
                    for feature_rows in rows:
                        np.add.at(sums, feature_rows, column)
            expected += np.ascontiguousarray(pair_sums.T).view(np.float32)
        return observed.reshape(-1, BRANCHING_FACTOR), expected


class GradientAscent:
    """Gradient ascent on a weight table. Each weight's learning rate decays with its accumulated curvature."""

    def __init__(self, rows: int) -> None:
        self.table = np.zeros((rows, BRANCHING_FACTOR), np.float32)
        self._curvature = np.full((rows, BRANCHING_FACTOR), PRIOR_CURVATURE)

    def step(
        self, rows: np.ndarray, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        self._curvature[rows] += (observed + expected) / 2
        self.table[rows] += STEP_SIZE * (observed - expected) / self._curvature[rows]
