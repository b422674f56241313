"""Deduplication of multi-line passages using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum. Boundaries therefore
depend only on nearby lines: a passage is chunked the same way in every text that contains it, except at its two ends.
Chunks have at least two lines, and three on average. An isolated duplicate line, such as a heading, is kept.

Two cases cannot rely on a local minimum. A long segment, such as a run of identical lines, is split every
STRETCH_LINES lines from its start. A short header or footer is anchored to the text boundary, so the first two and
last two lines are also chunks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import let, named, struct_of
from citeshelf.llm.documents import document_key, pack_with_key
from citeshelf.operators.joins import shuffled
from citeshelf.operators.versions import deduplicate
from citeshelf.sources.scratch import materialize

WINDOW_LINES = 2
STRETCH_LINES = 8

_LENGTH_BITS = (STRETCH_LINES + 1).bit_length()


def remove_repeated_chunks(
    documents: DataFrame, window: int = WINDOW_LINES, min_bytes: int = 0
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines`, `n_removed_lines` and the `removed` ranges for each row.

    Among byte-identical chunks of at least `min_bytes`, only the first is kept, ordered by id (nulls first) and then
    by position. Each removed range has a 0-based `first_line` and `n_lines`. Null, empty and single-line texts are
    unchanged. Duplicate rows count as one document and are not deduplicated against each other. Long text is processed
    in full, other columns are ignored, and empty input produces empty output.
    """
    n_removed_lines = F.aggregate(
        "removed.n_lines", F.lit(0), lambda acc, lines: acc + lines
    )
    counts = named(
        n_lines=F.size(_split_lines()).cast("long"),
        n_removed_lines=n_removed_lines.cast("long"),
    )
    return _deduplicate_chunks(documents, window, min_bytes).select(
        "key.doc_id", F.col("left").alias("text"), *counts, "removed"
    )


def deduplicate_lines(
    documents: DataFrame, window: int = WINDOW_LINES, min_bytes: int = 0
) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_chunks`, keeping all columns and dropping rows that become blank."""
    cleaned = deduplicate(
        _deduplicate_chunks(documents, window, min_bytes), "key", ["key"]
    )
    retained = cleaned.filter((F.size("removed") == 0) | F.col("left").rlike(r"\S"))
    other_columns = pack_with_key(documents).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    joined = retained.join(shuffled(other_columns, documents.count()), "key")
    return joined.select(
        F.col("row").withField("text", F.col("left")).alias("row")
    ).select("row.*")


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _pack_chunk(start: Column, end: Column) -> Column:
    """Pack start and length into a long that sorts by start. Spark's set functions take quadratic time on structs."""
    return F.shiftleft(start.cast("long"), _LENGTH_BITS) + (end - start)


def _chunk_start(chunk: Column) -> Column:
    return F.shiftright(chunk, _LENGTH_BITS).cast("int")


def _chunk_end(chunk: Column) -> Column:
    return _chunk_start(chunk) + chunk.bitwiseAND(2**_LENGTH_BITS - 1).cast("int")


def _chunk_text(lines: Column, chunk: Column) -> Column:
    return F.array_join(
        F.slice(
            lines, _chunk_start(chunk) + 1, _chunk_end(chunk) - _chunk_start(chunk)
        ),
        "\n",
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute cyclic polynomial hashes: XOR each line hash with the preceding hashes, rotated by their distance."""

    def rotate_previous(index: Column, distance: int) -> Column:
        previous_hash = F.coalesce(F.get(hashes, index - distance), F.lit(0))
        return F.shiftleft(previous_hash, distance).bitwiseOR(
            F.shiftrightunsigned(previous_hash, 64 - distance)
        )

    def hash_window(line_hash: Column, index: Column) -> Column:
        return reduce(
            lambda acc, distance: acc.bitwiseXOR(rotate_previous(index, distance)),
            range(1, window),
            line_hash,
        )

    return F.transform(hashes, hash_window)


def _split_into_chunks(rolling: Column) -> Column:
    """Compute packed chunks from the rolling hashes of a text with at least two lines."""
    n_lines = F.size(rolling)

    def is_boundary(value: Column, index: Column) -> Column:
        leaves_two_lines = index.between(1, n_lines - 3)
        return (
            leaves_two_lines
            & (value < F.get(rolling, index - 1))
            & (value <= F.get(rolling, index + 1))
        )

    def split_segment(start: Column, end: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            return _pack_chunk(
                offset,
                F.when(
                    offset + STRETCH_LINES <= end - 2, offset + STRETCH_LINES
                ).otherwise(end),
            )

        return F.transform(
            F.sequence(start, end - 2, F.lit(STRETCH_LINES)), build_chunk
        )

    def split_at(boundaries: Column) -> Column:
        return F.flatten(
            F.zip_with(
                F.array_prepend(boundaries, 0),
                F.array_append(boundaries, n_lines),
                split_segment,
            )
        )

    boundaries = F.array_compact(
        F.transform(
            rolling, lambda value, index: F.when(is_boundary(value, index), index + 1)
        )
    )
    return F.array_union(
        let(boundaries, split_at),
        F.array(_pack_chunk(F.lit(0), F.lit(2)), _pack_chunk(n_lines - 2, n_lines)),
    )


def _hashed_chunks(rows: DataFrame, window: int, min_bytes: int) -> DataFrame:
    def chunk_and_hash(lines: Column) -> Column:
        def hash_chunk(chunk: Column) -> Column:
            return let(
                _chunk_text(lines, chunk),
                lambda content: struct_of(
                    chunk=chunk,
                    digest=F.xxhash64(content),
                    size=F.octet_length(content),
                ),
            )

        rolling = let(
            F.transform(lines, lambda line: F.xxhash64(line)),
            lambda lines: _rolling_hashes(lines, window),
        )
        return F.transform(let(rolling, _split_into_chunks), hash_chunk)

    chunks = rows.filter(F.col("text").contains("\n")).select(
        "key", F.inline(let(_split_lines(), chunk_and_hash))
    )
    return chunks.filter(F.col("size") >= min_bytes).drop("size")


def _deduplicate_chunks(documents: DataFrame, window: int, min_bytes: int) -> DataFrame:
    """Return `key`, `text`, the `removed` line ranges and the remaining text (`left`) for each row.

    Both joins on the texts use the same two columns, so Spark shuffles them once and reuses the exchange.
    """
    rows = documents.select(document_key().alias("key"), "text")
    chunks = materialize(_hashed_chunks(rows, window, min_bytes))
    # Materialize both sides so adaptive query execution can split the skewed join partition of a very common chunk.
    duplicate_hashes = materialize(
        chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = (
        chunks.join(duplicate_hashes, "digest", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("chunk").alias("suspects"))
    )
    candidates = materialize(candidates)
    n_candidates = candidates.count()

    # Extract content only for chunks with a duplicate hash. Grouping by content then rules out hash collisions.
    def extract_contents(lines: Column) -> Column:
        return F.transform(
            "suspects",
            lambda chunk: struct_of(chunk=chunk, content=_chunk_text(lines, chunk)),
        )

    contents = rows.join(shuffled(candidates, n_candidates), "key").select(
        "key", F.inline(let(_split_lines(), extract_contents))
    )
    first_occurrences = (
        contents.groupBy("content")
        .agg(F.min(F.struct("key", "chunk")).alias("first"))
        .select("first.*")
    )
    retained_chunks = first_occurrences.groupBy("key").agg(
        F.collect_list("chunk").alias("staying")
    )
    duplicate_chunks = F.array_sort(
        F.array_except("suspects", F.coalesce("staying", F.array()))
    )
    removals = candidates.join(retained_chunks, "key", "left").select(
        "key", let(duplicate_chunks, _merge_chunks).alias("removed")
    )

    remaining_text = F.when(
        F.size("removed") > 0, let(_split_lines(), _remaining_text)
    ).otherwise(F.col("text"))
    joined = rows.join(shuffled(removals, n_candidates), "key", "left")
    return joined.withColumns(
        {"removed": F.coalesce("removed", F.array()), "left": remaining_text}
    )


def _merge_chunks(chunks: Column) -> Column:
    """Merge adjacent or overlapping chunks into line ranges. Assumes sorted chunks with non-decreasing ends."""

    def build_range(first: Column, last: Column) -> Column:
        return struct_of(
            first_line=_chunk_start(first),
            n_lines=_chunk_end(last) - _chunk_start(first),
        )

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            _chunk_end(F.get(chunks, index - 1)) < _chunk_start(F.get(chunks, index)),
            F.lit(True),
        )

    first_chunks = F.filter(chunks, lambda _, index: has_gap_before(index))
    last_chunks = F.filter(chunks, lambda _, index: has_gap_before(index + 1))
    return F.zip_with(first_chunks, last_chunks, build_range)


def _remaining_text(lines: Column) -> Column:
    starts = F.array_prepend(
        F.transform(
            "removed",
            lambda line_range: line_range["first_line"] + line_range["n_lines"],
        ),
        0,
    )
    ends = F.array_append(F.col("removed.first_line"), F.size(lines))
    retained_segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(retained_segments), "\n")
