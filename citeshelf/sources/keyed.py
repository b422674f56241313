"""Tables with keyed lookups and updates whose cost scales with the number of keys rather than the table size.

Each row is assigned a zone by hashing its key, and a range of zones forms a bucket. Buckets are Parquet partitions
whose files are sorted by zone and key. A lookup therefore reads only the matching buckets, and Parquet's min/max
statistics, dictionaries and Bloom filters skip most of the data in them. Updates are copy-on-write: a new version
rewrites the affected partitions and references the others in earlier versions. Unchanged rows are copied by the tasks
that read them, without a shuffle, and inserted rows are written to a separate file in the same partition.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeshelf.operators.joins import union_tables, anti_join_parts
from citeshelf.sources import schemas
from citeshelf.sources.files import Location
from citeshelf.sources.formats import CODEC, empty_dataframe, data_skipping_options
from citeshelf.sources.tables import ADDED, FULL, ParquetTable, Version

# An update rewrites whole buckets and a scan opens them all, so the bucket count scales with sqrt(row count).
ROOT_PER_BUCKET = 24
MIN_BUCKETS, MAX_BUCKETS = 8, 16_384
ZONES_PER_BUCKET = 1024
MAX_LISTED_ZONES = 100_000
MAX_ZONE_RANGES = 64

# Rebucket a table once its target bucket count reaches this multiple of its current count.
REBUCKET_FACTOR = 4

# Each update may add a file to a partition. After this many updates, the next one compacts the partition.
MAX_PATCHES = 4

# Small enough to sort in memory. Count data compresses so well that file size is a poor proxy for memory use.
COPIED_ROWS_PER_TASK = 500_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Manifest(NamedTuple):
    """Version metadata: row and bucket counts, the version that stores each partition, and whether any row changed.

    `patches` counts the updates to each partition since it was last compacted.
    """

    rows: int
    buckets: int
    partitions: Mapping[str, str]
    changed: bool = True
    patches: Mapping[str, int] = {}


class KeyedTable(ParquetTable):
    """A Parquet table bucketed by the lookup `key`. The `identity` columns identify a row and default to the key.

    Integer columns in `partition_by` precede the bucket in the partition path, so filters on them also prune files.
    """

    MANIFEST = "_MANIFEST"

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: str,
        identity: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        stamped: bool = False,
    ) -> None:
        super().__init__(location, schema, [*partition_by, "bucket"], stamped)
        self.key = key
        self.identity = list(identity) or [key]

    def manifest(self, version: Version | None = None) -> Manifest:
        folder = (version or self.require_current()[-1]).folder
        return Manifest(**json.loads((folder / self.MANIFEST).read_text()))

    def row_count(self) -> int:
        return self.manifest().rows

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the last of the given versions."""
        selected_versions = self.require_current() if versions is None else versions
        manifest = (
            self.manifest(selected_versions[-1])
            if selected_versions
            else Manifest(0, MIN_BUCKETS, {})
        )
        return self._partitions(manifest, manifest.partitions).select(
            *self.schema.names
        )

    def around(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `keys`, pruned by bucket and zone. Evaluates `keys` once or twice."""
        manifest = self.manifest()
        zones_df = keys.select(self._zone(manifest.buckets).alias("zone")).distinct()
        zones = sorted(
            zone for (zone,) in zones_df.limit(MAX_LISTED_ZONES + 1).collect()
        )
        if len(zones) <= MAX_LISTED_ZONES:
            buckets, predicate = {
                zone // ZONES_PER_BUCKET for zone in zones
            }, _in_zones(zones)
        else:
            buckets, predicate = {
                bucket for (bucket,) in zones_df.select(_bucket()).distinct().collect()
            }, F.lit(True)
        partition_names = [
            name
            for name in manifest.partitions
            if int(name.rpartition("=")[2]) in buckets
        ]
        return (
            self._partitions(manifest, partition_names)
            .filter(predicate)
            .select(*self.schema.names)
        )

    def zoned(
        self, rows: DataFrame, by: Sequence[str], expected_rows: int, min_tasks: int = 1
    ) -> DataFrame:
        """Add the `zone` column and range-partition the rows to match the layout of a table of the expected size.

        The `by` columns spread a hot key across tasks. Grouping by at least the zone, key and `by` adds no shuffle.
        """
        n_buckets = self._buckets_for(expected_rows)
        zoned_df = rows.withColumn("zone", self._zone(n_buckets))
        return zoned_df.repartitionByRange(
            max(n_buckets, min_tasks), "zone", self.key, *by
        )

    def replace(
        self, rows: DataFrame, tag: str | None = None, expected_rows: int = 0
    ) -> None:
        """Replace the table's contents. Rows already partitioned by `zoned` are written without another shuffle."""
        with self.new_version(FULL, tag or self.origin) as folder:
            n_buckets = self._buckets_for(expected_rows)
            bucket_rows = self._placed if "zone" in rows.columns else self._gathered
            partitions, n_rows = self._write_partitions(
                bucket_rows(rows.select(*self.schema.names), n_buckets), folder
            )
            self._describe(folder, Manifest(n_rows, n_buckets, partitions))

    def append(self, rows: DataFrame, tag: str | None = None) -> Version:
        return self.apply(rows.withColumn("sign", F.lit(1)), tag)

    def apply(self, changes: DataFrame, tag: str | None = None) -> Version:
        """Commit a version that deletes the rows with `sign` -1 and inserts the rows with `sign` 1.

        The changes are stored in the same version, as a change feed for downstream tables.
        """
        before = self.manifest()
        with self.new_version(ADDED, tag or self.origin) as folder:
            writer = changes.select(*self.schema.names, F.col("sign").cast("int")).write
            writer.parquet((folder / "changes").path, compression=CODEC)
            changes = self.changes([Version.at(folder)])
            row_deltas = dict(
                self._placed(changes, before.buckets)
                .groupBy(self._partition_name())
                .sum("sign")
                .collect()
            )
            n_rows, n_buckets, affected = (
                before.rows + sum(row_deltas.values()),
                before.buckets,
                row_deltas.keys(),
            )
            patched = {
                name
                for name in affected & before.partitions.keys()
                if before.patches.get(name, 0) < MAX_PATCHES
            }
            if self._buckets_for(n_rows) >= REBUCKET_FACTOR * n_buckets:
                n_buckets, affected, patched = (
                    self._buckets_for(n_rows),
                    affected | before.partitions.keys(),
                    set(),
                )

            partitions = {
                name: version_name
                for name, version_name in before.partitions.items()
                if name not in affected
            }
            if affected:
                rewritten_df = self._rewritten(
                    before, changes, affected - patched, patched, n_buckets
                )
                partitions |= self._write_partitions(rewritten_df, folder)[0]
            patches = {
                name: count
                for name, count in before.patches.items()
                if name not in affected
            }
            patches |= {
                name: before.patches.get(name, 0) + 1
                for name in patched & partitions.keys()
            }
            self._describe(
                folder,
                Manifest(n_rows, n_buckets, partitions, bool(row_deltas), patches),
            )
        return Version.at(folder)

    def increments_since(self, number: int) -> list[Version] | None:
        increments = super().increments_since(number)
        return increments and [
            version for version in increments if self.manifest(version).changed
        ]

    def changes(self, increments: Sequence[Version]) -> DataFrame:
        spark = self.location.spark
        change_schema = schemas.record(self.schema, sign=schemas.INT)
        folders = [(version.folder / "changes").pattern for version in increments]
        return (
            spark.read.schema(change_schema).parquet(*folders)
            if folders
            else empty_dataframe(spark, change_schema)
        )

    def unused(self) -> list[Location]:
        """Return the folders of superseded versions, and of partitions in current versions that were later rewritten."""
        active = self.manifest().partitions if self.exists() else {}
        stored = [
            (version.folder, name)
            for version in self.current()
            for name in self._written(version.folder)
        ]
        return super().unused() + [
            folder / "rows" / name
            for folder, name in stored
            if active.get(name) != folder.name
        ]

    def _rewritten(
        self,
        before: Manifest,
        changes: DataFrame,
        compacted: Collection[str],
        patched: Collection[str],
        n_buckets: int,
    ) -> DataFrame:
        """Apply the changes to the given partitions. In `patched` ones, only inserts and delete candidates are shuffled."""
        delete_keys = changes.filter("sign < 0").select(*self.identity)
        to_shuffle = [changes.filter("sign > 0").drop("sign")]
        to_copy = []
        if patched:
            anti_joined_df, passthrough_df = anti_join_parts(
                self._in_small_tasks(before, patched), delete_keys
            )
            to_shuffle.append(anti_joined_df)
            to_copy.append(self._placed(passthrough_df, n_buckets))
        if before.partitions.keys() & compacted:
            to_shuffle.extend(
                anti_join_parts(
                    self._partitions(before, compacted).select(*self.schema.names),
                    delete_keys,
                )
            )
        return union_tables(
            [*to_copy, self._gathered(union_tables(to_shuffle), n_buckets)]
        )

    def _in_small_tasks(self, manifest: Manifest, names: Collection[str]) -> DataFrame:
        """Read the partitions in enough scans to keep tasks small, since Spark splits each scan across all cores."""
        n_rows, names = manifest.rows * len(names) // len(manifest.partitions), sorted(
            names
        )
        rows_per_scan = (
            COPIED_ROWS_PER_TASK * self.location.spark.sparkContext.defaultParallelism
        )
        n_scans = min(n_rows // rows_per_scan + 1, len(names))
        return union_tables(
            self._partitions(manifest, names[i::n_scans]) for i in range(n_scans)
        ).select(*self.schema.names)

    def _buckets_for(self, n_rows: int) -> int:
        """Return the target bucket count, assuming each extra partition column splits the rows about MIN_BUCKETS ways."""
        n_buckets = min(
            max(math.ceil(math.sqrt(n_rows) / ROOT_PER_BUCKET), MIN_BUCKETS),
            MAX_BUCKETS,
        )
        return math.ceil(n_buckets / MIN_BUCKETS ** (len(self.partition_by) - 1))

    def _zone(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(n_buckets * ZONES_PER_BUCKET)).cast(
            "int"
        )

    def _placed(self, rows: DataFrame, n_buckets: int) -> DataFrame:
        return rows.withColumn("zone", self._zone(n_buckets)).withColumn(
            "bucket", _bucket()
        )

    def _gathered(self, rows: DataFrame, n_buckets: int) -> DataFrame:
        """Rebalance the rows by the partition columns. A partition skewed by a hot key is split across tasks."""
        return self._placed(rows, n_buckets).hint("rebalance", *self.partition_by)

    def _partition_name(self) -> Column:
        values = [
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self.partition_by
        ]
        return F.format_string(
            "/".join(f"{name}=%s" for name in self.partition_by), *values
        )

    def _partitions(self, manifest: Manifest, names: Collection[str]) -> DataFrame:
        spark = self.location.spark
        storage_schema = schemas.record(
            self.schema, zone=schemas.INT, bucket=schemas.INT
        )
        version_names = manifest.partitions
        folders = [
            (self.location / version_names[name] / "rows" / name).pattern
            for name in names
            if name in version_names
        ]
        reader = spark.read.schema(storage_schema).options(
            basePath=self.location.path, ignoreInvalidPartitionPaths=True
        )
        return (
            reader.parquet(*folders)
            if folders
            else empty_dataframe(spark, storage_schema)
        )

    def _write_partitions(
        self, bucketed_df: DataFrame, folder: Location
    ) -> tuple[dict[str, str], int]:
        """Write the rows as sorted partitions, and return the new manifest entries and the row count."""

        def write_parquet(df: DataFrame) -> None:
            writer = df.sortWithinPartitions(
                *self.partition_by, "zone", self.key, *self.identity
            ).write
            writer.options(**data_skipping_options(self.key)).partitionBy(
                *self.partition_by
            ).parquet((folder / "rows").path)

        n_rows = self._measured(bucketed_df, folder, write_parquet)
        return dict.fromkeys(self._written(folder), folder.name), n_rows

    def _written(self, folder: Location) -> list[str]:
        partition_folders = (folder / "rows").glob(
            "/".join(f"{name}=*" for name in self.partition_by)
        )
        return [
            partition.path.rpartition("/rows/")[2] for partition in partition_folders
        ]

    def _describe(self, folder: Location, manifest: Manifest) -> None:
        (folder / self.MANIFEST).create(json.dumps(manifest._asdict()))


def _bucket() -> Column:
    return F.floor(F.col("zone") / ZONES_PER_BUCKET).cast("int")


def _in_zones(zones: list[int]) -> Column:
    """Build a predicate that matches the sorted `zones` with both an IN list and ranges.

    Parquet can skip row groups using an IN list, but can skip pages only using ranges.
    """
    if not zones:
        return F.lit(False)
    widest_gaps = sorted(pairwise(zones), key=lambda gap: gap[0] - gap[1])[
        : MAX_ZONE_RANGES - 1
    ]
    bounds = sorted(
        [zones[0], *(zone for gap in widest_gaps for zone in gap), zones[-1]]
    )
    ranges = " OR ".join(
        f"zone >= {lower} AND zone <= {upper}"
        for lower, upper in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(f"zone IN ({', '.join(map(str, zones))}) AND ({ranges})")
