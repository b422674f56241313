"""Tables bucketed by join key, so that only the other side of a join is shuffled."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeshelf.sources import schemas
from citeshelf.sources.files import Location
from citeshelf.sources.formats import data_skipping_options
from citeshelf.sources.tables import ADDED, FOLDED_FROM, FULL, ParquetTable, Version

# A single task joins a bucket with all rows that reference it, and that data should fit in memory.
ROWS_PER_BUCKET = 250_000


class ReplacedBuckets(NamedTuple):
    """The buckets in which a version supersedes all earlier versions, and their previous total row count."""

    buckets: Sequence[int] = ()
    rows: int = 0


class BucketedTable(ParquetTable):
    """A table of catalog data, bucketed and sorted by `key`.

    A full overwrite creates one bucket per shuffle partition, or more if `expected_rows` requires it. Spark reads
    bucketing metadata only from its catalog, so the files are briefly registered as an external table to write
    them or to plan a scan. Revisions are copy-on-write: each rewrites the affected buckets, and readers load the
    remaining buckets from earlier versions.
    """

    BUCKETS, DISPLACED, REVISIONS = "_BUCKETS", "_DISPLACED", "_revisions/rows"

    def __init__(self, location: Location, schema: StructType, key: str) -> None:
        super().__init__(location, schema, stamped=True)
        self.key = key
        self.expected_rows = 0

    def bucket_count(self) -> int:
        return self._buckets(self.require_current()[0].folder)

    def planned_buckets(self) -> int:
        """Returns the number of buckets that a full overwrite would create."""
        shuffle_partitions = int(
            self.location.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return max(shuffle_partitions, self.expected_rows // ROWS_PER_BUCKET + 1)

    def read_bucketed(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Reads the current rows of all or selected buckets. Joins and aggregations on the key do not shuffle them."""
        spark = self.location.spark
        folders = [version.folder for version in self.require_current()]
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self._buckets(folders[0])} BUCKETS"
        with self._catalog_entry() as table_name:
            ddl = f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet {bucket_spec} LOCATION :files"
            spark.sql(ddl, {"files": self._files(folders, buckets)})
            return spark.table(table_name)

    def revise(self, revisions: DataFrame) -> None:
        """Publishes a new version in which a `sign` of -1 deletes a row and 1 replaces the row with the same key.

        `revisions` is read several times and is also published as a change feed for downstream tables.
        """
        base_version = self.require_current()[0]
        n_buckets = self._buckets(base_version.folder)
        row_deltas = dict(
            revisions.groupBy(F.pmod(F.hash(self.key), F.lit(n_buckets)))
            .sum("sign")
            .collect()
        )
        if not row_deltas:
            self.append(self.read([]))
            return

        row = F.struct(*self.schema.names)
        revisions_by_key = revisions.groupBy(self.key).agg(
            F.max(F.struct("sign", row.alias("row"))).alias("revision")
        )
        joined = self.read_bucketed(row_deltas.keys()).join(
            revisions_by_key, self.key, "left"
        )
        merged = joined.filter("revision IS NULL OR revision.sign > 0").withColumn(
            "row", F.coalesce("revision.row", row)
        )
        kind = (
            ADDED
            if len(row_deltas) < n_buckets
            else f"{FOLDED_FROM}{base_version.number}"
        )
        with self.new_version(kind, self.origin) as folder:
            replaced = ReplacedBuckets(
                sorted(row_deltas),
                self._write(merged.select("row.*"), folder) - sum(row_deltas.values()),
            )
            (folder / self.DISPLACED).create(json.dumps(replaced._asdict()))
            revisions.withColumn("sign", F.col("sign").cast("int")).write.parquet(
                (folder / self.REVISIONS).path
            )

    def is_revision(self, version: Version) -> bool:
        return (version.folder / self.REVISIONS).exists()

    def changes(self, increments: Sequence[Version]) -> DataFrame:
        revisions = list(filter(self.is_revision, increments))
        inserts = super().changes(
            [version for version in increments if version not in revisions]
        )
        reader = self.location.spark.read.schema(
            schemas.record(self.schema, sign=schemas.INT)
        )
        folders = [(version.folder / self.REVISIONS).pattern for version in revisions]
        return inserts.unionByName(reader.parquet(*folders)) if folders else inserts

    def row_count(self) -> int:
        return super().row_count() - sum(
            self._displaced(version.folder).rows for version in self.current()[1:]
        )

    def unused(self) -> list[Location]:
        """Returns the superseded versions, plus bucket files in current versions that have since been rewritten."""
        rewritten = self._rewritten([version.folder for version in self.current()])
        return super().unused() + [
            file
            for folder, stale in rewritten
            if stale
            for file in folder.glob(_bucket_file_pattern(stale))
        ]

    def _is_increment(self, version: Version) -> bool:
        return version.kind == ADDED or self.is_revision(version)

    def _buckets(self, folder: Location) -> int:
        return int((folder / self.BUCKETS).read_text())

    def _displaced(self, folder: Location) -> ReplacedBuckets:
        metadata_file = folder / self.DISPLACED
        return (
            ReplacedBuckets(**json.loads(metadata_file.read_text()))
            if metadata_file.exists()
            else ReplacedBuckets()
        )

    def _rewritten(
        self, folders: Sequence[Location]
    ) -> Iterator[tuple[Location, frozenset[int]]]:
        """Yields each version's directory, latest first, with the buckets that later versions have rewritten."""
        stale: frozenset[int] = frozenset()
        for folder in reversed(folders):
            yield folder, stale
            stale = stale.union(self._displaced(folder).buckets)

    def _files(
        self, folders: Sequence[Location], buckets: Collection[int] | None = None
    ) -> str:
        """Returns a single glob for the active files of the given versions, since a table has only one location."""
        all_buckets = set(range(self._buckets(folders[0])))
        active = {
            folder.name: set(buckets or all_buckets) - stale
            for folder, stale in self._rewritten(folders)
        }
        globs = [
            name if ids == all_buckets else f"{name}/{_bucket_file_pattern(ids)}"
            for name, ids in active.items()
            if ids
        ]
        return f"{folders[0].parent.pattern}/{{{','.join(globs)}}}"

    def _read(self, folders: Sequence[Location]) -> DataFrame:
        return self.location.spark.read.schema(self.schema).parquet(
            self._files(folders)
        )

    def _write(self, rows: DataFrame, folder: Location) -> int:
        prior_versions = [] if Version.at(folder).kind == FULL else self.current()
        n_buckets = (
            self._buckets(prior_versions[0].folder)
            if prior_versions
            else self.planned_buckets()
        )

        def write_buckets(df: DataFrame) -> None:
            writer = (
                df.write.bucketBy(n_buckets, self.key)
                .sortBy(self.key)
                .options(**data_skipping_options(self.key))
            )
            with self._catalog_entry() as table_name:
                # Spark reads the new table back and would interpret a path containing brackets as a glob.
                writer.option("__globPaths__", False).saveAsTable(
                    table_name, "parquet", path=folder.absolute_path()
                )

        n_rows = self._measured(
            rows.select(*self.schema.names).repartition(n_buckets, self.key),
            folder,
            write_buckets,
        )
        (folder / self.BUCKETS).create(str(n_buckets))
        return n_rows

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yields a unique external table name and drops the table on exit, leaving its files intact."""
        table_name = f"citeshelf_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.location.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _bucket_file_pattern(buckets: Collection[int]) -> str:
    """Returns a glob for the given buckets' files. Spark puts the bucket ID just before the file extensions."""
    bucket_ids = ",".join(f"{bucket:05d}" for bucket in sorted(buckets))
    return f"part-*_{{{bucket_ids}}}.*"
