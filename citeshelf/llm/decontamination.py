"""Detect benchmark passages in training documents with spaced seeds, using only native Spark expressions.

A seed is the hash of the words at a mask's 1 positions; words at its 0 positions are ignored. Documents are joined to
benchmark items on their seeds, and the words around each hit are compared. Masks are validated to be lossless: for any
placement of the allowed substitutions in a window, at least one seed avoids all of them.

Each hit is verified in its own row and reduced to a few bits in the bitmap for a short block of the document. A text
that repeats one word a million times therefore needs no more memory than any other text of the same length.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeshelf.functions.columns import let, struct_of
from citeshelf.llm.documents import (
    select_with_barrier,
    document_key,
    sanitize_text,
    exclude_documents,
)
from citeshelf.operators.joins import skew_aware_join, prefilter_by_keys
from citeshelf.sources.scratch import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"
BITMAP_BITS = 64

# Mask families, most selective first.
MASK_FAMILIES = (
    ("1101111", "110010111"),
    ("1110111",),
    ("11011",),
    ("111",),
    ("11",),
    ("1",),
)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as a window of words that matches within a substitution rate, ignoring case and punctuation.

    The window is `window` words long, or the whole item if that is shorter. The rate is `substitutions` per `window`
    words, with the allowed count rounded down: by default 2 for 13 words, 1 for 7 to 12, and none for 6 or fewer.
    """

    window: int = 13
    substitutions: int = 2
    mask_families: tuple[tuple[str, ...], ...] = MASK_FAMILIES

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= BITMAP_BITS // 2:
            raise ValueError(
                f"A window must be longer than its substitutions, and at most {BITMAP_BITS // 2} words."
            )
        for size in range(1, self.window + 1):
            self.masks(size)

    def masks(self, size: int) -> tuple[str, ...]:
        """Return the first mask family that detects every matching window of the given size."""
        for family in self.mask_families:
            seed_placements = [
                {start + offset for offset in _mask_offsets(mask)}
                for mask in family
                for start in range(size - len(mask) + 1)
            ]
            substitution_patterns = itertools.combinations(
                range(size), size * self.substitutions // self.window
            )
            if all(
                any(seed.isdisjoint(pattern) for seed in seed_placements)
                for pattern in substitution_patterns
            ):
                return family
        raise ValueError(
            f"Every family of masks would miss some window of {size} words."
        )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_RULE = OverlapRule()


def find_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each row's `doc_id` and its `overlaps` with `benchmark_df` (`item_id`, `text`), ordered by position.

    An overlap is a contiguous span of words covered by matching windows of one item. It has `first_word` (zero-based),
    `n_words`, `n_substituted` (words that differ from the item's in all of those windows) and `item_id`. Items of any
    length can match, so filter on `n_words` to ignore very short overlaps.

    Null and empty texts on either side never match. Duplicate rows get the same result, and duplicate items count once;
    items that tie for a passage are all listed. Long texts are searched in full, and other columns are ignored. Empty
    document input returns no rows, and an empty benchmark produces no overlaps.
    """
    coverage_df = _compute_block_coverage(documents_df, benchmark_df, rule)
    overlaps_df = (
        _merge_overlaps(coverage_df)
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("overlap")).alias("overlaps"))
    )
    joined_df = documents_df.select(document_key().alias("key")).join(
        overlaps_df, "key", "left"
    )
    return joined_df.select(
        "key.doc_id", F.coalesce("overlaps", F.array()).alias("overlaps")
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no overlap, preserving all columns."""
    return exclude_documents(
        documents_df,
        _compute_block_coverage(documents_df, benchmark_df, rule)
        .select("key")
        .distinct(),
    )


class _SeedConfig:
    """Masks for the given `window_sizes`, and the amount of context a seed's windows can span.

    A seed's context is `frame` words long and starts `reach` words before the seed. The contexts of all seeds that
    start in one `block` of words fit exactly in one bitmap.
    """

    def __init__(self, rule: OverlapRule, window_sizes: list[int]) -> None:
        self.sizes_of: dict[str, list[int]] = {}
        for size in window_sizes:
            for mask in rule.masks(size):
                self.sizes_of.setdefault(mask, []).append(size)
        self.reach = max(
            max(sizes) - len(mask) for mask, sizes in self.sizes_of.items()
        )
        self.frame = self.reach + max(window_sizes)
        self.block = BITMAP_BITS + 1 - self.frame

    def seeds(
        self,
        words_col: str,
        position: Column,
        mask_conditions: Mapping[str, Column] | None = None,
    ) -> Column:
        """Explode to one `seed` per mask, null if the mask fails its `mask_conditions` entry or does not fit."""

        def hash_seed(mask: str) -> Column:
            seed_words = [
                F.get(words_col, position + offset) for offset in _mask_offsets(mask)
            ]
            is_applicable = seed_words[-1].isNotNull() & (
                mask_conditions[mask] if mask_conditions else True
            )
            return F.when(is_applicable, F.xxhash64(F.lit(int(mask, 2)), *seed_words))

        return F.explode(F.array(*map(hash_seed, self.sizes_of))).alias("seed")

    def around(self, words: Column, position: Column, length: int) -> Column:
        """Return `length` words from the start of the context for `position`, padded with nulls outside the text."""
        start = position - self.reach
        return F.transform(
            F.sequence(start, start + length - 1), lambda i: F.get(words, i)
        )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text()), F.lit(WORD), 0)


def _explode_positions(tokenized_df: DataFrame) -> DataFrame:
    return tokenized_df.withColumn(
        "position",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))),
    )


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", bits.cast("long"), num_bits)


def _union_bitmaps(bitmaps: Iterable[Column]) -> Column:
    return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps)


def _set_bit_positions(bitmap_col: str) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(BITMAP_BITS - 1)),
        lambda bit: F.getbit(bitmap_col, bit) == 1,
    )


def _in_bounds_bitmap(context_col: str) -> Column:
    """Return a bitmap of the context positions that fall within the text."""
    empty_bitmap = F.lit(0).cast("long")
    return F.aggregate(
        F.reverse(context_col),
        empty_bitmap,
        lambda acc, word: 2 * acc + word.isNotNull().cast("long"),
    )


def _compute_block_coverage(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Compute bitmaps of `covered` and exactly matching (`agreed`) words per `key`, `item_id` and `first_word` (bit 0)."""
    items_df = select_with_barrier(
        benchmark_df, item_id="item_id", words=_extract_words()
    ).filter(F.size("words") > 0)
    items_df = materialize(
        items_df.withColumn("size", F.least(F.size("words"), F.lit(rule.window)))
    )
    seed_config = _SeedConfig(
        rule, sorted(items_df.agg(F.collect_set("size")).first()[0]) or [rule.window]
    )
    mask_conditions = {
        mask: F.col("size").isin(sizes) for mask, sizes in seed_config.sizes_of.items()
    }
    item_context = seed_config.around(
        F.col("words"), F.col("position"), seed_config.frame
    ).alias("theirs")
    item_seeds_df = _explode_positions(items_df).select(
        "item_id",
        "size",
        item_context,
        seed_config.seeds("words", F.col("position"), mask_conditions),
    )
    item_seeds_df = item_seeds_df.dropna(subset="seed")

    hits_df = _find_seed_hits(
        documents_df, item_seeds_df.select("seed").distinct(), seed_config
    )
    join_inputs = hits_df.withColumn(
        "ours_inside", _in_bounds_bitmap("ours")
    ), item_seeds_df.distinct().withColumn("inside", _in_bounds_bitmap("theirs"))
    pairs_df = skew_aware_join(*join_inputs, "seed", row_width=seed_config.frame)
    match_bits = [
        F.get("ours", i).eqNullSafe(F.get("theirs", i)).cast("long")
        for i in range(seed_config.frame)
    ]
    comparison_cols = {
        "inside": F.col("inside").bitwiseAND(F.col("ours_inside")),
        "equal": _union_bitmaps(
            F.shiftleft(bit, i) for i, bit in enumerate(match_bits)
        ),
    }

    def match_window(start: int) -> Column:
        window_mask = F.shiftleft(_shift_left(F.lit(1), F.col("size")) - 1, start)
        n_substituted = F.col("size") - F.bit_count(
            window_mask.bitwiseAND(F.col("equal"))
        )
        is_within_limit = n_substituted * rule.window <= rule.substitutions * F.col(
            "size"
        )
        return F.when(
            is_within_limit & (window_mask.bitwiseAND(F.col("inside")) == window_mask),
            window_mask,
        ).otherwise(0)

    block_keys = ["key", "item_id", "first_word"]
    compared_df = select_with_barrier(
        pairs_df,
        **comparison_cols,
        **{name: name for name in (*block_keys, "offset", "size")},
    )
    matching_windows = _union_bitmaps(map(match_window, range(seed_config.reach + 1)))
    grouped_blocks = compared_df.withColumn("windows", matching_windows).groupBy(
        *block_keys
    )
    bitmaps = {
        "covered": F.col("windows"),
        "agreed": F.col("windows").bitwiseAND(F.col("equal")),
    }
    aggregates = [
        F.bit_or(_shift_left(bits, F.col("offset"))).alias(name)
        for name, bits in bitmaps.items()
    ]
    return grouped_blocks.agg(*aggregates).filter("covered != 0")


def _find_seed_hits(
    documents_df: DataFrame, item_seeds_df: DataFrame, seed_config: _SeedConfig
) -> DataFrame:
    """Return each hit's `key`, `seed` and context (`ours`), which starts `offset` words after its block's `first_word`.

    Only documents with a hit are tokenized a second time, and only blocks containing a hit are extracted.
    """
    position = F.col("position")
    positions_df = _explode_positions(
        select_with_barrier(documents_df, key=document_key(), words=_extract_words())
    )
    seeds_df = positions_df.select(
        "key", position, seed_config.seeds("words", position)
    ).dropna(subset="seed")
    offset = position % seed_config.block
    hits_by_block = skew_aware_join(
        seeds_df, item_seeds_df, "seed", "left_semi"
    ).groupBy("key", (position - offset).alias("start"))
    hit_bitmaps_df = hits_by_block.agg(
        F.bit_or(_shift_left(F.lit(1), offset)).alias("offsets")
    )
    candidates_df = materialize(
        hit_bitmaps_df.groupBy("key").agg(
            F.collect_list(F.struct("start", "offsets")).alias("blocks")
        )
    )

    def extract_passages(words: Column) -> Column:
        def extract_passage(block: Column) -> Column:
            passage_words = seed_config.around(words, block["start"], BITMAP_BITS)
            return struct_of(
                first_word=block["start"] - seed_config.reach,
                offsets=block["offsets"],
                passage=passage_words,
            )

        return F.transform("blocks", extract_passage)

    texts_df = prefilter_by_keys(
        documents_df.select(document_key().alias("key"), "text"),
        candidates_df.select("key"),
    )
    return (
        texts_df.join(candidates_df, "key")
        .select("key", F.inline(let(_extract_words(), extract_passages)))
        .withColumn("offset", F.explode(_set_bit_positions("offsets")))
        .withColumn("ours", F.slice("passage", F.col("offset") + 1, seed_config.frame))
        .select(
            "key",
            "first_word",
            "offset",
            "ours",
            seed_config.seeds("ours", F.lit(seed_config.reach)),
        )
        .dropna(subset="seed")
    )


def _merge_overlaps(coverage_df: DataFrame) -> DataFrame:
    """Merge the words covered by each item into contiguous spans, returning a `key` and `overlap` for each span."""
    bits_df = coverage_df.repartition("key").withColumn(
        "bit", F.explode(_set_bit_positions("covered"))
    )
    bits_by_word = bits_df.groupBy(
        "key", "item_id", (F.col("first_word") + F.col("bit")).alias("word")
    )
    run_id = F.col("word") - F.row_number().over(
        Window.partitionBy("key", "item_id").orderBy("word")
    )
    runs_df = bits_by_word.agg(
        F.max(F.getbit("agreed", "bit")).alias("agreed")
    ).withColumn("run", run_id)
    n_words = F.count("*").cast("int")
    n_substituted = F.count_if(F.col("agreed") == 0).cast("int")
    overlap = struct_of(
        first_word=F.min("word"),
        n_words=n_words,
        n_substituted=n_substituted,
        item_id="item_id",
    )
    return runs_df.groupBy("key", "item_id", "run").agg(overlap.alias("overlap"))
