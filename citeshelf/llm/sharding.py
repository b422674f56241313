"""Sharding with a fixed number of virtual slots, using only native Spark expressions.

A document's text always hashes to the same one of a few thousand slots, and a small map assigns each slot to a shard.
To rebalance or change the shard count, a new map version reassigns a few slots, so only their documents move.
Identical texts always share a slot, so duplicates whose total size exceeds the target shard size cause skew. When
balanced shards matter more than co-locating duplicates, a map can hash `doc_id` instead of the text.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeshelf.functions.columns import typed_literal, named
from citeshelf.functions.numbers import coalesce_zero
from citeshelf.sources.files import Location
from citeshelf.sources.scratch import materialize
from citeshelf.sources.tables import ParquetTable

SLOTS = 4096
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. `hashed` names the column that is hashed to assign rows to slots."""

    version: int
    shards: tuple[int, ...]
    hashed: str

    def slot(self) -> Column:
        return _hash_to_slot(self.hashed, len(self.shards))

    def shard(self, slot: Column) -> Column:
        return typed_literal(self.shards, "array<int>")[slot]


class SlotMapStore:
    """Versioned slot map storage. Each version is one row and includes the slot sizes used to balance it."""

    def __init__(self, location: Location) -> None:
        schema = StructType.fromDDL(
            "shards array<int>, slot_bytes array<long>, hashed string"
        )
        self.table = ParquetTable(location, schema)

    def read(self, version: int | None = None) -> SlotMap | None:
        """Return the given version (the latest by default), or None if it does not exist."""
        selected = [
            entry for entry in self.table.history() if version in (None, entry.number)
        ][-1:]
        if not selected:
            return None
        row = self.table.read(selected).first()
        return SlotMap(selected[0].number, tuple(row.shards), row.hashed)

    def publish(self, shards: list[int], slot_bytes: list[int], hashed: str) -> SlotMap:
        row = typed_literal(
            {"shards": shards, "slot_bytes": slot_bytes, "hashed": hashed},
            self.table.schema,
        )
        self.table.replace(
            self.table.location.spark.range(1, numPartitions=1).select(
                F.inline(F.array(row))
            )
        )
        return SlotMap(self.table.history()[-1].number, tuple(shards), hashed)


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    map_store: SlotMapStore,
    n_slots: int = SLOTS,
    hashed: str = "text",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Rebalance the stored slot map for these documents, publish it if it changed, and assign each row to a shard.

    Returns `doc_id`, `size` (UTF-8 bytes plus one), `text_crc32`, `virtual_slot`, `shard`, `position` (contiguous
    from 0 within each shard) and `map_version`. Null text is treated as empty. Duplicate rows each get their own
    position; ties go to the lowest slot, shard and id. `n_slots` and `hashed` apply only to the first map version,
    which is published even for empty input. Texts are never split, so one larger than the target shard size produces
    an oversized shard. Other columns are ignored.
    """
    previous_map = map_store.read()
    n_slots, hashed = (
        (len(previous_map.shards), previous_map.hashed)
        if previous_map
        else (n_slots, hashed)
    )
    if not 1 <= n_shards <= n_slots:
        raise ValueError(
            f"The number of shards must lie between 1 and the {n_slots} slots."
        )
    text_bytes = _to_binary("text")
    text_stats = named(
        size=F.length(text_bytes).cast("long") + 1, text_crc32=F.crc32(text_bytes)
    )
    records = materialize(
        documents.select(
            "doc_id", *text_stats, _hash_to_slot(hashed, n_slots).alias("virtual_slot")
        )
    )

    slot_bytes = [0] * n_slots
    slot_rows = [0] * n_slots
    for slot, size, n_rows in (
        records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_bytes[slot], slot_rows[slot] = size, n_rows
    shards = balance_slots(
        slot_bytes, n_shards, previous_map.shards if previous_map else (), tolerance
    )
    unchanged = previous_map and previous_map.shards == tuple(shards)
    return _placed(
        records,
        previous_map if unchanged else map_store.publish(shards, slot_bytes, hashed),
        slot_rows,
    )


def balance_slots(
    slot_bytes: list[int],
    n_shards: int,
    previous_shards: tuple[int, ...],
    tolerance: float,
) -> list[int]:
    """Return a shard for each slot, reusing `previous_shards` if every shard is within `tolerance` of the target load.

    Otherwise, each shard keeps the slots that fit its target load, large slots first. The rest are assigned greedily,
    largest first, to the least-loaded shard. Empty slots get a small weight so that they are also spread evenly.
    """
    weights = [size + 1 / len(slot_bytes) for size in slot_bytes]
    target_load = sum(weights) / n_shards
    old_loads = [0] * max([n_shards, *(shard + 1 for shard in previous_shards)])
    for weight, shard in zip(weights, previous_shards):
        old_loads[shard] += weight
    is_balanced = len(old_loads) == n_shards and all(
        abs(load - target_load) <= tolerance * target_load for load in old_loads
    )
    if previous_shards and is_balanced:
        return list(previous_shards)

    shards = [0] * len(weights)
    loads = [0] * n_shards
    unassigned_slots = []
    for slot in sorted(
        range(len(weights)),
        key=lambda slot: -max(weights[slot], tolerance * target_load),
    ):
        shard = previous_shards[slot] if previous_shards else n_shards
        if shard < n_shards and (
            loads[shard] == 0 or loads[shard] + weights[slot] <= target_load
        ):
            shards[slot] = shard
            loads[shard] += weights[slot]
        else:
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned_slots, key=lambda slot: -weights[slot]):
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], shards[slot]))
    return shards


def write_shards(documents: DataFrame, slot_map: SlotMap, output_dir: Location) -> None:
    """Write to a new directory partitioned by `shard`, with multiple tasks per shard. Replaces any `shard` column."""
    shard = slot_map.shard(slot_map.slot())
    documents.withColumn("shard", shard).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(output_dir.path)


def _to_binary(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def _hash_to_slot(hashed: str, n_slots: int) -> Column:
    return F.pmod(F.xxhash64(_to_binary(hashed)), F.lit(n_slots)).cast("int")


def _placed(records: DataFrame, slot_map: SlotMap, slot_rows: list[int]) -> DataFrame:
    """Compute each row's position as its row number within a salt bucket (`lane`) plus that bucket's shard offset.

    Each slot gets one bucket, plus one for each multiple of the mean row count that it holds, so there are fewer than
    twice as many buckets as slots.
    """
    mean_rows = sum(slot_rows) // len(slot_rows) + 1
    bucket_counts = typed_literal(
        [n_rows // mean_rows + 1 for n_rows in slot_rows], "array<int>"
    )
    slot = F.col("virtual_slot")
    salted = records.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), bucket_counts[slot])
    )
    bucket_keys = ["virtual_slot", "lane"]

    offset_window = (
        Window.partitionBy("shard")
        .orderBy(*bucket_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = (
        salted.groupBy(*bucket_keys).count().withColumn("shard", slot_map.shard(slot))
    )
    offsets = buckets.select(
        *bucket_keys,
        "shard",
        coalesce_zero(F.sum("count").over(offset_window)).alias("offset"),
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy("doc_id", "text_crc32", "size")
        )
        - 1
    )
    position_columns = named(
        position=F.col("offset") + index_in_bucket, map_version=F.lit(slot_map.version)
    )
    with_offsets = salted.join(F.broadcast(offsets), bucket_keys)
    return with_offsets.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", *position_columns
    )
