"""Find the exact top co-occurring items for each item without shuffling all item pairs.

Items are integer ids, partitioned round-robin into blocks. Each pair of blocks forms a tile, which receives those
blocks' members from every set that has members in both. All co-occurrences of a pair therefore fall in one tile,
whose task counts pairs for a batch of items at a time and emits only candidates for the top N.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citeshelf.workers import lengths_to_offsets, ship_library

# Each set member is shuffled at most once per block, and a task holds the members of at most two blocks.
MIN_BLOCKS, MEMBERS_PER_BLOCK = 16, 16_000_000
TILES_PER_TASK = 3
PAIRS_PER_BATCH = 1 << 18

_PACKED_COLUMNS = ("left_sizes", "left", "right_sizes", "right")
_TILE_SCHEMA = pa.schema(
    dict.fromkeys(("row", "column"), pa.int32())
    | dict.fromkeys(_PACKED_COLUMNS, pa.binary())
)


class ItemFrequencies(NamedTuple):
    """The number of sets containing each item. Ids are ordered by count, so each count is stored with its first id."""

    first_items: np.ndarray
    counts: np.ndarray

    def of(self, items: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_items, items, "right") - 1]


def find_similar_items(
    sets: DataFrame, items: DataFrame, n: int, min_shared: int, items_per_batch: int
) -> DataFrame:
    """Return each `item`'s top `n` `partner`s by Jaccard `similarity`, among those sharing at least `min_shared` sets.

    `sets` has one column, an array of distinct ints. `items` must be materialized and give the `count` of sets per
    `item`, with ids in ascending order of count. All partners tied at the cutoff are returned, except that ties between
    partners with equal counts are broken by lowest id. `shared` is the number of sets containing both items.
    """
    histogram = sorted(
        items.groupBy("count").agg(F.min("item"), F.count("*")).collect()
    )
    counts, first_items, sizes = np.array(histogram, np.int64).reshape(-1, 3).T
    frequencies = ItemFrequencies(first_items, counts)
    num_members = int(counts @ sizes)
    num_blocks = max(MIN_BLOCKS, num_members // MEMBERS_PER_BLOCK + 1)

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            tile_batch
            for batch in batches
            for tile_batch in _build_tiles(batch.column(0), num_blocks)
        )

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        blocks = [_TileBlock.of(tile, name) for name in ("left", "right")]
        directions = (
            [blocks] if tile["row"][0] == tile["column"][0] else [blocks, blocks[::-1]]
        )
        pair_counts = (
            batch
            for own, other in directions
            for batch in _count_cooccurrences(own, other, min_shared, items_per_batch)
        )
        columns = zip(
            *(_top_candidate_pairs(*batch, frequencies, n) for batch in pair_counts)
        )
        return pa.table(
            list(map(np.concatenate, columns)),
            ["item", "partner", "shared", "similarity"],
        )

    ship_library(sets.sparkSession)
    num_partitions = (
        min(
            num_blocks * (num_blocks + 1) // 2 // TILES_PER_TASK,
            num_members * num_blocks // PAIRS_PER_BATCH,
        )
        + 1
    )
    tiles = (
        sets.mapInArrow(split_into_tiles, from_arrow_schema(_TILE_SCHEMA))
        .repartition(num_partitions, "row", "column")
        .groupBy("row", "column")
    )
    candidates = tiles.applyInArrow(
        find_tile_candidates, "item long, partner long, shared long, similarity double"
    )
    rank = F.rank().over(Window.partitionBy("item").orderBy(F.desc("similarity")))
    return candidates.withColumn("place", rank).where(F.col("place") <= n).drop("place")


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    offsets = lengths_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def _positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run."""
    bounds = _run_bounds(*columns)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def _build_tiles(sets: pa.Array, num_blocks: int) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per non-empty tile: its two block ids and each block's per-set sizes and members."""
    members, set_ids = sets.flatten().to_numpy(), np.repeat(
        np.arange(len(sets)), sets.value_lengths().to_numpy()
    )
    order = np.argsort(members % num_blocks, kind="stable")
    members, set_ids = members[order], set_ids[order]
    bounds = _run_bounds(members % num_blocks, set_ids)
    starts = bounds[:-1]
    sizes = np.diff(bounds).astype("<i4")
    run_blocks = members[starts] % num_blocks
    run_set_ids = set_ids[starts]

    def pack_runs(runs: np.ndarray) -> list[bytes]:
        return [
            sizes[runs].tobytes(),
            members[_concat_ranges(starts[runs], sizes[runs])].astype("<i4").tobytes(),
        ]

    for low, high in pairwise(_run_bounds(run_blocks)):
        left_run_by_set = np.full(len(sets), -1)
        left_run_by_set[run_set_ids[low:high]] = np.arange(low, high)
        matching_runs = low + np.flatnonzero(left_run_by_set[run_set_ids[low:]] >= 0)
        right_run_groups = np.split(
            matching_runs, _run_bounds(run_blocks[matching_runs])[1:-1]
        )
        rows = [
            (
                run_blocks[low],
                run_blocks[runs[0]],
                *pack_runs(left_run_by_set[run_set_ids[runs]]),
                *pack_runs(runs),
            )
            for runs in right_run_groups
        ]
        yield pa.RecordBatch.from_arrays(
            list(map(list, zip(*rows))), schema=_TILE_SCHEMA
        )


class _TileBlock(NamedTuple):
    """One block of a tile, stored as per-set `sizes` and a flattened array of `members`."""

    sizes: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table, name: str) -> _TileBlock:
        return cls(
            *(
                np.frombuffer(b"".join(tile[column].to_pylist()), "<i4")
                for column in (f"{name}_sizes", name)
            )
        )


def _count_cooccurrences(
    own: _TileBlock, other: _TileBlock, min_shared: int, items_per_batch: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of items in `own`, their partners in `other` and co-occurrence counts. No item spans batches."""
    packed_keys = own.members.astype(np.int64) << 32
    packed_keys |= np.repeat(np.arange(len(own.sizes), dtype=np.int32), own.sizes)
    packed_keys.sort()
    items = (packed_keys >> 32).astype(np.int32)
    set_ids = packed_keys.astype(np.int32)
    del packed_keys
    set_offsets = lengths_to_offsets(other.sizes)
    item_starts = _run_bounds(items)[:-1]
    pair_offsets = lengths_to_offsets(
        np.add.reduceat(other.sizes[set_ids], item_starts, dtype=np.int64)
    )[:-1]
    batch_bounds = _run_bounds(
        pair_offsets // PAIRS_PER_BATCH, np.arange(len(item_starts)) // items_per_batch
    )
    for low, high in pairwise(np.append(item_starts, len(items))[batch_bounds]):
        sizes = other.sizes[set_ids[low:high]]
        pairs = np.repeat(items[low:high].astype(np.int64) << 32, sizes)
        pairs |= other.members[_concat_ranges(set_offsets[set_ids[low:high]], sizes)]
        pairs.sort()
        bounds = _run_bounds(pairs)
        shared_counts = np.diff(bounds)
        frequent_indices = np.flatnonzero(shared_counts >= min_shared)
        item, partner = np.divmod(pairs[bounds[frequent_indices]], 1 << 32)
        yield tuple(
            column[item != partner]
            for column in (item, partner, shared_counts[frequent_indices])
        )


def _top_candidate_pairs(
    item: np.ndarray,
    partner: np.ndarray,
    shared_counts: np.ndarray,
    frequencies: ItemFrequencies,
    n: int,
) -> tuple[np.ndarray, ...]:
    """Return pairs that may rank in an item's top `n`, with similarities. Input must be sorted by item and partner."""
    partner_counts = frequencies.of(partner)
    similarity = shared_counts / (frequencies.of(item) + partner_counts - shared_counts)
    order = np.lexsort((-similarity, item))
    keys = item[order], similarity[order], partner_counts[order]
    top_indices = order[
        _positions_in_runs(*keys[:1])
        - _positions_in_runs(*keys[:2])
        + _positions_in_runs(*keys)
        < n
    ]
    return (
        item[top_indices],
        partner[top_indices],
        shared_counts[top_indices],
        similarity[top_indices],
    )
