"""Near-duplicate detection using 64-bit SimHash fingerprints and multi-index hashing.

Fingerprints are indexed by each of their segments. Two that differ in few bits differ in even fewer within some
segment, so probing a small Hamming ball around every segment finds all neighbours (Norouzi et al., "Fast Search in
Hamming Space with Multi-Index Hashing", 2012). Only distinct fingerprints are searched, so exact duplicates add no
search cost.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, typed_literal, named
from citeshelf.llm.batches import (
    Tokens,
    lengths_to_offsets,
    append_suffix,
    to_utf8_bytes,
    vectorized,
)
from citeshelf.llm.documents import (
    document_key,
    pack_with_key,
    materialize_for_join,
    sanitize_text,
    exclude_documents,
)
from citeshelf.operators.graphs import connected_components
from citeshelf.operators.versions import deduplicate
from citeshelf.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BITS = 64

# Roughly the number of exact lookups needed to replace a bucket scan at the default distance.
HOT_BUCKET_THRESHOLD = 512

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint as a long: the bitwise majority of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace with A-Z lowercased, and each shingle's words are joined with spaces. A text with
    fewer than `shingle_words` words is a single shingle, and one with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        tokens = Tokens.of(pc.ascii_lower(texts))
        n_words = tokens.counts - 1
        n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
        doc_idx = np.repeat(np.arange(len(texts)), n_shingles)
        first_token = (
            np.arange(len(doc_idx))
            + (tokens.bounds - lengths_to_offsets(n_shingles))[doc_idx]
        )
        token_bytes, offsets = to_utf8_bytes(append_suffix(tokens.strings, " "))
        starts = offsets[first_token]
        ends = offsets[first_token + np.minimum(n_words, shingle_words)[doc_idx]] - 1
        shingles = map(
            token_bytes.tobytes().__getitem__, map(slice, starts.data, ends.data)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)),
            "<u8",
            len(doc_idx),
        )

        bit_counts = [
            np.bincount(256 * doc_idx + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return [
            np.packbits(
                2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
            ).view("<i8")
        ]

    return vectorized(fingerprint_batch, "fingerprint long")(sanitize_text(text))[
        "fingerprint"
    ]


def _bit_flip_masks(bits: list[int], radius: int) -> list[int]:
    """Return all signed 64-bit masks that flip at most `radius` of the given bits."""
    subsets = (
        subset
        for count in range(radius + 1)
        for subset in itertools.combinations(bits, count)
    )
    return [_mask(subset) for subset in subsets]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all pairs of distinct fingerprints within `max_distance` bits, as `node` and the smaller `other`.

    Hot buckets, those with more than `hot_threshold` entries, are not scanned. Instead, the Hamming ball is expanded
    over the bits outside the segment and full fingerprints are looked up. This finds the same pairs at a cost
    independent of bucket size.
    """
    n_segments = max(2, max_distance // 2 + 1)
    segments = [
        list(range(BITS * i // n_segments, BITS * (i + 1) // n_segments))
        for i in range(n_segments)
    ]
    radius, remainder = divmod(max_distance, n_segments)
    flip_masks = [
        _bit_flip_masks(bits, radius if i <= remainder else radius - 1)
        for i, bits in enumerate(segments)
    ]
    segment_masks = typed_literal([_mask(bits) for bits in segments], "array<long>")
    bucket_keys = ["segment", "value"]
    node, other = F.col("node"), F.col("other")

    entries = fingerprints.select(
        "fingerprint", F.posexplode(segment_masks).alias("segment", "mask")
    )
    entries = entries.select(
        "fingerprint",
        "segment",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"),
    )
    hot_buckets = materialize(
        entries.groupBy(*bucket_keys)
        .count()
        .filter(F.col("count") > hot_threshold)
        .select(*bucket_keys)
    )
    index = materialize(
        entries.join(hot_buckets, bucket_keys, "left_anti").withColumnRenamed(
            "fingerprint", "other"
        )
    )
    probes = entries.withColumn(
        "flip",
        F.explode(typed_literal(flip_masks, "array<array<long>>")[F.col("segment")]),
    )
    probes = probes.withColumns(
        {
            "node": F.col("fingerprint"),
            "value": F.col("value").bitwiseXOR(F.col("flip")),
        }
    )
    candidates = probes.join(index.hint("merge"), bucket_keys).select("node", "other")

    if not hot_buckets.isEmpty():
        expanded = _expand_probe_candidates(
            probes.join(hot_buckets, bucket_keys, "left_semi"), segments, max_distance
        )
        existing = fingerprints.select(F.col("fingerprint").alias("other"))
        candidates = candidates.unionByName(
            expanded.join(existing, "other", "left_semi")
        )
    return candidates.filter(
        (other < node) & (F.bit_count(node.bitwiseXOR(other)) <= max_distance)
    ).distinct()


def _expand_probe_candidates(
    probes: DataFrame, segments: list[list[int]], max_distance: int
) -> DataFrame:
    """Pair each `node` with every possible `other` value within `max_distance` that maps to the probed bucket."""
    non_segment_masks = [
        [_mask([bit]) for bit in range(BITS) if bit not in bits] for bits in segments
    ]
    free_bits = typed_literal(non_segment_masks, "array<array<long>>")[F.col("segment")]
    expanded = probes.select(
        "node", "segment", "flip", F.lit(None).cast("long").alias("last")
    )
    for step in range(max_distance):
        # To avoid duplicates, add bits in a fixed order and stop expanding a candidate once it skips a step.
        remaining_bits = (
            F.filter(free_bits, lambda bit: bit > F.col("last")) if step else free_bits
        )
        next_bits = F.when(
            F.bit_count("flip") < max_distance, remaining_bits
        ).otherwise(F.array())
        expanded = expanded.withColumn(
            "last", F.explode(F.array_append(next_bits, F.lit(None).cast("long")))
        )
        expanded = expanded.withColumn(
            "flip", F.col("flip").bitwiseOR(F.coalesce("last", F.lit(0)))
        )
    return expanded.select(
        "node", F.col("node").bitwiseXOR(F.col("flip")).alias("other")
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    return documents.select(
        *named(key=document_key(), fingerprint=simhash("text", shingle_words))
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group near-duplicates, returning `key`, `fingerprint` and `first` (the key of the group's first document)."""
    fingerprints = materialize(fingerprints)
    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("no_id"), "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    roots = connected_components(near_pairs(nodes, max_distance)).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )

    # Materialize both sides so that AQE can split the skewed join partitions of very large groups.
    with_roots = materialize(with_roots)
    representatives = materialize(
        with_roots.groupBy("root").agg(F.min("first")["key"].alias("first"))
    )
    groups = materialize(
        with_roots.drop("first")
        .join(representatives, "root")
        .select("fingerprint", "first")
    )
    return fingerprints.join(groups, "fingerprint")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows get the same result. `component_id` is null only if
    all ids in the component are null. Long texts are not truncated, tied bits resolve to 0, other columns are
    ignored, and empty input returns no rows.
    """
    grouped = _group_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id from each `find_near_duplicate_groups` group, preserving all columns."""
    return _keep_first_per_group(
        documents, _compute_fingerprints(documents, shingle_words), max_distance
    )


def drop_near_duplicates_by_original(
    documents: DataFrame,
    originals: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate like `drop_near_duplicates`, but compare the original texts from before lines were removed.

    Line deduplication reduces near-duplicates to the fragments in which they differ, so their current texts no longer
    match. A document's original has the same id and contains all of its lines. Documents without an original are kept.
    """
    line_hashes = F.transform(F.split(sanitize_text(), "\n"), lambda line: F.hash(line))
    original_hashes = originals.select(
        "doc_id",
        *named(all_lines=line_hashes, fingerprint=simhash("text", shingle_words)),
    )
    current_hashes = documents.select(
        "doc_id", *named(key=document_key(), lines=line_hashes)
    )
    joined = current_hashes.join(
        materialize(deduplicate(original_hashes, "doc_id", ["fingerprint"])).hint(
            "merge"
        ),
        "doc_id",
    )
    matched = joined.filter(F.size(F.array_except("lines", "all_lines")) == 0)
    return _keep_first_per_group(
        documents, matched.select("key", "fingerprint"), max_distance
    )


def _keep_first_per_group(
    documents: DataFrame, fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    key_counts = (
        _group_fingerprints(fingerprints, max_distance).groupBy("key", "first").count()
    )
    duplicates = materialize(
        key_counts.filter((F.col("key") != F.col("first")) | (F.col("count") > 1))
    )
    unique_documents = exclude_documents(documents, duplicates)
    duplicated_first_keys = duplicates.filter(F.col("key") == F.col("first")).select(
        "key"
    )
    if duplicated_first_keys.isEmpty():
        return unique_documents
    duplicated_rows = pack_with_key(documents).join(
        materialize_for_join(duplicated_first_keys), "key", "left_semi"
    )
    return unique_documents.union(
        duplicated_rows.dropDuplicates(["key"]).select("row.*")
    )
