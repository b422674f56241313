"""Document fingerprints based on polynomial prefix hashes.

A text's prefix array holds the cumulative sums of `(code point + 1) * base ** position` modulo a prime. The hash of
any span is the difference of two entries, so spans are compared in constant time and common extensions are found
by binary search. Two primes give 62 bits, which protects against accidental but not adversarial collisions. Only one
sum per CHECKPOINT_INTERVAL is stored, costing one byte per code point; the sums in between are computed on demand.

A fingerprint is the hex encoding of the length, the full-text hash and MAX_GRID_POINTS prefix hashes. The prefix
hashes are sampled at a stride equal to the smallest power of two that covers the text. Any two fingerprints
therefore share a grid on which their spans can be compared without the original texts.

Positions are 0-based code point offsets. Null text is treated as empty, long text is not truncated, and other columns
are ignored. Rows are processed independently with no shuffle, so duplicate rows get the same result and empty input
produces empty output.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, as_column
from citeshelf.llm.batches import to_code_points, vectorized
from citeshelf.llm.documents import sanitize_text

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_583_458_089, 1_117_431_497)
_INVERSES = tuple(pow(base, -1, prime) for base, prime in zip(BASES, PRIMES))
_MODULI = np.array(PRIMES)[:, None]

MAX_GRID_POINTS = 32
CHECKPOINT_INTERVAL = 16
_SUM_BATCH_SIZE = 1 << 14


@cache
def _power_table(bases: tuple[int, ...], step: int) -> np.ndarray:
    """Precompute `base ** (step * n)` modulo each prime for every 16-bit n."""
    table = np.ones_like(_MODULI)
    while table.shape[1] < 1 << 16:
        factors = [
            [pow(base, step * table.shape[1], prime)]
            for base, prime in zip(bases, PRIMES)
        ]
        table = np.hstack([table, table * factors % _MODULI])
    return table


def _mod_pow(bases: tuple[int, ...], exponents: np.ndarray) -> np.ndarray:
    return (
        _power_table(bases, 1)[:, exponents & 0xFFFF]
        * _power_table(bases, 1 << 16)[:, exponents >> 16]
        % _MODULI
    )


def _polynomial_terms(groups: np.ndarray, group_indices: np.ndarray) -> np.ndarray:
    """Compute, per prime, the contribution of each group of CHECKPOINT_INTERVAL coefficients to the prefix sums."""
    return (
        _mod_pow(BASES, np.arange(CHECKPOINT_INTERVAL))
        @ groups.T
        % _MODULI
        * _mod_pow(BASES, CHECKPOINT_INTERVAL * group_indices)
        % _MODULI
    )


def _strides(lengths: np.ndarray) -> np.ndarray:
    return 1 << np.frexp(np.maximum(lengths - 1, 0) // MAX_GRID_POINTS)[1].astype(
        np.int64
    )


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Methods take and return one value per text."""

    def __init__(self, texts: pa.Array) -> None:
        codes, offsets = to_code_points(texts)
        self.codes = codes if len(codes) else np.zeros(1, np.int32)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        groups = codes[
            : len(codes) // CHECKPOINT_INTERVAL * CHECKPOINT_INTERVAL
        ].reshape(-1, CHECKPOINT_INTERVAL)
        self.sums = np.zeros((len(PRIMES), len(groups) + 1), np.int64)
        for start in range(0, len(groups), _SUM_BATCH_SIZE):
            batch = groups[start : start + _SUM_BATCH_SIZE]
            terms = _polynomial_terms(batch + 1, start + np.arange(len(batch)))
            self.sums[:, start + 1 : start + 1 + len(batch)] = self.sums[
                :, [start]
            ] + terms.cumsum(axis=1)

    def _prefix(self, end: np.ndarray) -> np.ndarray:
        group = end // CHECKPOINT_INTERVAL
        positions = CHECKPOINT_INTERVAL * group[:, None] + np.arange(
            CHECKPOINT_INTERVAL
        )
        return self.sums[:, group] + _polynomial_terms(
            (self.codes.take(positions, mode="clip") + 1) * (positions < end[:, None]),
            group,
        )

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of a span."""
        offset = self.starts + start
        high, low = (
            (self._prefix(offset + length) - self._prefix(offset))
            % _MODULI
            * _mod_pow(_INVERSES, offset)
            % _MODULI
        )
        return high << 32 | low

    def fingerprints(self) -> list[str]:
        strides = _strides(self.lengths)
        full_hashes = self.span(0, self.lengths)
        grid_hashes = [
            self.span(0, np.minimum(point * strides, self.lengths)) >> 32
            for point in range(1, MAX_GRID_POINTS + 1)
        ]
        fields = np.column_stack(
            [self.lengths, full_hashes >> 32, full_hashes, *grid_hashes]
        ).astype(">u4")
        return [row.tobytes().hex() for row in fields]

    def extension(
        self,
        start: np.ndarray,
        other: PrefixHashes,
        other_start: np.ndarray,
        limit: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension length from the given positions, forward or backward, up to `limit`."""
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backward else 0
            is_match = self.span(start - shift, mid) == other.span(
                other_start - shift, mid
            )
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low


def _compute_similarity(
    fingerprints: list[str], other_fingerprints: list[str]
) -> np.ndarray:
    fields = np.frombuffer(
        bytes.fromhex("".join([*fingerprints, *other_fingerprints])), ">u4"
    ).astype(np.int64)
    lengths, _, grid_hashes = np.split(
        fields.reshape(2, len(other_fingerprints), -1), [1, -MAX_GRID_POINTS], axis=2
    )
    strides = _strides(lengths)
    grid = strides.max(axis=0) * np.arange(1, MAX_GRID_POINTS + 1)
    prefixes = np.take_along_axis(
        grid_hashes, np.minimum(grid // strides, MAX_GRID_POINTS) - 1, axis=2
    )
    sizes = np.diff(np.minimum(grid, lengths), prepend=0)
    hashes = np.diff(prefixes, prepend=0) % PRIMES[0]
    matched_length = sizes[0].sum(
        axis=1, where=(sizes[0] == sizes[1]) & (hashes[0] == hashes[1])
    )
    max_length = lengths.max(axis=(0, 2))
    return np.where(max_length == 0, 1.0, matched_length / np.maximum(max_length, 1))


def fingerprint_similarity(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the fraction of the longer text covered by matching spans on the two fingerprints' common grid.

    The result is 1 for identical texts and null if either fingerprint is null. Shifted text does not count as a match.
    """

    def similarity_batch(*columns: pa.Array) -> list:
        null_mask = np.any([column.is_null() for column in columns], axis=0)
        empty_fingerprint = PrefixHashes(pa.array([""])).fingerprints()[0]
        return [
            pa.array(
                _compute_similarity(
                    *(
                        column.fill_null(empty_fingerprint).to_pylist()
                        for column in columns
                    )
                ),
                mask=null_mask,
            )
        ]

    return vectorized(similarity_batch, "likeness double")(fingerprint, other)[
        "likeness"
    ]


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_chars` and `fingerprint` for each row."""

    def fingerprint_batch(texts: pa.Array) -> list:
        hashes = PrefixHashes(texts)
        return [hashes.lengths, hashes.fingerprints()]

    digest = vectorized(fingerprint_batch, "n_chars long, fingerprint string")(
        sanitize_text()
    )
    return documents.select("doc_id", digest.alias("digest")).select(
        "doc_id", "digest.*"
    )


def compare_texts(text: ColumnOrName, other: ColumnOrName) -> Column:
    """Return a struct of `fingerprint`, `other_fingerprint`, `common_prefix`, `common_suffix` and `likeness`.

    The suffix does not overlap the prefix. `likeness` is the `fingerprint_similarity` of the two fingerprints.
    """

    def compare_batch(texts: pa.Array, other_texts: pa.Array) -> list:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        min_length = np.minimum(left.lengths, right.lengths)
        starts = np.zeros_like(min_length)
        prefix = left.extension(starts, right, starts, min_length)
        suffix = left.extension(
            left.lengths, right, right.lengths, min_length - prefix, backward=True
        )
        fingerprints = left.fingerprints(), right.fingerprints()
        return [*fingerprints, prefix, suffix, _compute_similarity(*fingerprints)]

    schema = "fingerprint string, other_fingerprint string, common_prefix long, common_suffix long, likeness double"
    return vectorized(compare_batch, schema)(sanitize_text(text), sanitize_text(other))


def longest_common_extension(
    text: ColumnOrName,
    start: ColumnOrName,
    other: ColumnOrName,
    other_start: ColumnOrName,
) -> Column:
    """Count consecutive matching code points from the given positions. Null if a position is null or out of bounds."""

    def extension_batch(
        texts: pa.Array, starts: pa.Array, other_texts: pa.Array, other_starts: pa.Array
    ) -> list:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        left_pos = starts.fill_null(-1).to_numpy()
        right_pos = other_starts.fill_null(-1).to_numpy()
        limit = np.minimum(left.lengths - left_pos, right.lengths - right_pos)
        in_bounds = (left_pos >= 0) & (right_pos >= 0) & (limit >= 0)
        return [
            pa.array(
                left.extension(
                    left_pos * in_bounds,
                    right,
                    right_pos * in_bounds,
                    limit * in_bounds,
                ),
                mask=~in_bounds,
            )
        ]

    start = as_column(start).cast("long")
    other_start = as_column(other_start).cast("long")
    return vectorized(extension_batch, "length long")(
        sanitize_text(text), start, sanitize_text(other), other_start
    )["length"]


def spans_equal(
    text: ColumnOrName,
    start: ColumnOrName,
    other: ColumnOrName,
    other_start: ColumnOrName,
    length: ColumnOrName,
) -> Column:
    """Return whether two spans of `length` match. False if a position or length is null or a span is out of bounds."""

    def compare_batch(
        texts: pa.Array, other_texts: pa.Array, *span_args: pa.Array
    ) -> list:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        left_pos, right_pos, size = (arg.to_numpy() for arg in span_args)
        limit = np.minimum(left.lengths - left_pos, right.lengths - right_pos)
        in_bounds = (left_pos >= 0) & (right_pos >= 0) & (size >= 0) & (size <= limit)
        return [
            in_bounds
            & (
                left.span(left_pos * in_bounds, size * in_bounds)
                == right.span(right_pos * in_bounds, size * in_bounds)
            )
        ]

    span_args = [
        F.coalesce(as_column(arg).cast("long"), F.lit(-1))
        for arg in (start, other_start, length)
    ]
    return vectorized(compare_batch, "equal boolean")(
        sanitize_text(text), sanitize_text(other), *span_args
    )["equal"]
