"""Versioned outputs that can be replaced or appended to without affecting concurrent readers.

Each write goes to a new numbered subfolder and becomes visible only once its commit marker exists. A job that fails
midway therefore leaves the previous snapshot readable, and a job may replace the table it is reading from.
Nothing is overwritten or deleted. Each output assumes a single writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeshelf.sources.files import Location, MissingInputError
from citeshelf.sources.formats import (
    CODEC,
    JSON_OPTIONS,
    empty_dataframe,
    read_csv,
    write_csv,
)
from citeshelf.sources.scratch import materialize

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
FULL, ADDED, FOLDED_FROM = "full", "added", "from"
DEFAULT_TAG = "run"


@dataclass(frozen=True)
class Version:
    """A single write. Its `tag` identifies the unit of work, so a rerun can detect that it is already committed."""

    number: int
    kind: str
    tag: str
    folder: Location

    @classmethod
    def at(cls, folder: Location) -> Version:
        number, kind, _, tag = folder.name.split("-", 3)
        return cls(int(number), kind, tag, folder)


class VersionedFolder:
    """A folder whose current snapshot is its last full version plus the incremental versions after it.

    A compacted version, of kind `fromN`, supersedes the earlier versions from number N onward.
    """

    def __init__(self, location: Location) -> None:
        self.location = location
        self._last_visible = math.inf

    def as_of(self, number: int) -> Self:
        """Return a view for time-travel reads as of the given version number."""
        snapshot = copy.copy(self)
        snapshot._last_visible = number
        return snapshot

    def history(self) -> list[Version]:
        versions = (
            Version.at(marker.parent)
            for marker in self.location.glob(f"*/{COMMIT_MARKER}")
        )
        return [version for version in versions if version.number <= self._last_visible]

    def latest_number(self) -> int:
        return max((version.number for version in self.history()), default=0)

    def current(self) -> list[Version]:
        current: list[Version] = []
        for version in self.history():
            if version.kind != ADDED:
                first_replaced = (
                    0
                    if version.kind == FULL
                    else int(version.kind.removeprefix(FOLDED_FROM))
                )
                current = [
                    previous for previous in current if previous.number < first_replaced
                ]
            current.append(version)
        return current

    def superseded(self) -> list[Version]:
        """Return the versions replaced by a later commit, and the uncommitted writes abandoned before one."""
        current = self.current()
        latest_number = max((version.number for version in current), default=0)
        all_versions = map(Version.at, self.location.glob("[0-9]*-*-*-*"))
        return [
            version
            for version in all_versions
            if version.number <= latest_number and version not in current
        ]

    def unused(self) -> list[Location]:
        """Return the folders that the current snapshot does not reference."""
        return [version.folder for version in self.superseded()]

    def increments_since(self, number: int) -> list[Version] | None:
        """Return the versions after the given one, or None if any of them is missing or not incremental."""
        newer_versions = [
            version for version in self.history() if version.number > number
        ]
        is_replayable = len(newer_versions) == self.latest_number() - number and all(
            map(self._is_increment, newer_versions)
        )
        return newer_versions if is_replayable else None

    def _is_increment(self, version: Version) -> bool:
        return version.kind == ADDED

    def exists(self) -> bool:
        return bool(self.history())

    def tags(self) -> set[str]:
        return {version.tag for version in self.history()}

    def require_current(self) -> list[Version]:
        current = self.current()
        if not current:
            raise MissingInputError(
                f"Nothing is stored at {self.location}. Run the job that writes it first."
            )
        return current

    @contextmanager
    def new_version(self, kind: str, tag: str = DEFAULT_TAG) -> Iterator[Location]:
        """Yield the folder for a new version, and commit it if the block succeeds."""
        folder = (
            self.location
            / f"{self.latest_number() + 1:08d}-{kind}-{uuid.uuid4().hex[:8]}-{tag}"
        )
        yield folder
        (folder / COMMIT_MARKER).create()


class Table(VersionedFolder, ABC):
    """A versioned table with a declared schema.

    If `origin` is set to a fingerprint of the inputs, writes are tagged with it and data from other origins is stale.
    """

    def __init__(self, location: Location, schema: StructType) -> None:
        super().__init__(location)
        self.schema = schema
        self.origin = DEFAULT_TAG

    @abstractmethod
    def _write(self, rows: DataFrame, folder: Location) -> None: ...

    @abstractmethod
    def _read(self, folders: Sequence[Location]) -> DataFrame: ...

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the current snapshot, or the given versions. Later writes do not affect the result."""
        selected_versions = self.require_current() if versions is None else versions
        folders = [version.folder for version in selected_versions]
        return (
            self._read(folders)
            if folders
            else empty_dataframe(self.location.spark, self.schema)
        )

    def changes(self, increments: Sequence[Version]) -> DataFrame:
        """Return the change feed for the given increments, with `sign` 1 for inserts and -1 for any deletes."""
        return self.read(increments).withColumn("sign", F.lit(1))

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        self._publish(rows, FULL, tag)

    def append(self, rows: DataFrame, tag: str | None = None) -> Version:
        return self._publish(rows, ADDED, tag)

    def fold(
        self, rows: DataFrame, start_version: Version, tag: str | None = None
    ) -> None:
        """Commit the rows as a compacted version that replaces the current versions from `start_version` onward."""
        self._publish(
            rows,
            (
                FULL
                if start_version == self.current()[0]
                else f"{FOLDED_FROM}{start_version.number}"
            ),
            tag,
        )

    def _publish(self, rows: DataFrame, kind: str, tag: str | None) -> Version:
        with self.new_version(kind, tag or self.origin) as folder:
            self._write(rows, folder)
        return Version.at(folder)

    def is_usable(self) -> bool:
        """Return whether the table exists and is not known to have been built from different inputs."""
        origins = {version.tag for version in self.current()}
        if self.origin != DEFAULT_TAG and origins - {self.origin, DEFAULT_TAG}:
            log.warning(
                "%s was built from other input files or settings and is not used.",
                self.location,
            )
            return False
        return bool(origins)

    def ensure(self, compute: Callable[[], DataFrame]) -> None:
        """Build the table if it is missing or stale."""
        if not self.is_usable():
            self.replace(compute())

    def append_if_any(self, rows: DataFrame) -> None:
        """Append the rows, skipping the commit if there are none and the table already exists."""
        if self.exists():
            rows = materialize(rows, CODEC)
            if rows.isEmpty():
                return
        self.append(rows)


class ParquetTable(Table):
    """A table of Parquet files with exactly the declared columns.

    A `stamped` table records its row count and latest retrieval time during each write. These statistics are stored
    inside each version, so they are committed with the data and always stay in sync with it.
    """

    STAMP, ROWS = "_RETRIEVED_AT", "_ROWS"

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partition_by: Sequence[str] = (),
        stamped: bool = False,
    ) -> None:
        super().__init__(location, schema)
        self.partition_by = partition_by
        self.stamped = stamped

    def _write(self, rows: DataFrame, folder: Location) -> None:
        def write_parquet(df: DataFrame) -> None:
            df.write.partitionBy(*self.partition_by).parquet(
                folder.path, compression=CODEC
            )

        if self.stamped:
            self._measured(rows.select(*self.schema.names), folder, write_parquet)
        else:
            write_parquet(rows.select(*self.schema.names))

    def _measured(
        self, rows: DataFrame, folder: Location, write_fn: Callable[[DataFrame], None]
    ) -> int:
        """Write the rows with `write_fn`, store the observed statistics and return the row count."""
        observation = Observation()
        max_retrieved_at = (
            F.unix_micros(F.max("retrieved_at")) if self.stamped else F.lit(None)
        )
        write_fn(
            rows.observe(
                observation,
                F.count("*").alias("rows"),
                max_retrieved_at.alias("micros"),
            )
        )
        n_rows, micros = observation.get.values()
        (folder / self.ROWS).create(str(n_rows))
        if micros is not None:
            (folder / self.STAMP).create(
                (
                    datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
                ).isoformat()
            )
        return n_rows

    def _read(self, folders: Sequence[Location]) -> DataFrame:
        # Each version is its own partition root, which Spark would otherwise reject as conflicting directory structures.
        reader = self.location.spark.read.schema(self.schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*[folder.pattern for folder in folders])

    def row_count(self) -> int:
        if not self.stamped:
            return self.read().count()
        return sum(
            int((version.folder / self.ROWS).read_text())
            for version in self.require_current()
        )

    def retrieved_at(self) -> datetime | None:
        timestamp_files = [version.folder / self.STAMP for version in self.current()]
        return max(
            (
                datetime.fromisoformat(file.read_text())
                for file in timestamp_files
                if file.exists()
            ),
            default=None,
        )


class CsvTable(Table):
    """A table of CSV files with a header. It may contain any subset of the declared columns."""

    def _write(self, rows: DataFrame, folder: Location) -> None:
        write_csv(rows, folder)

    def _read(self, folders: Sequence[Location]) -> DataFrame:
        return read_csv(folders, self.schema)


class JsonDocument(VersionedFolder):
    """A single JSON file for a dashboard, committed together with sidecar files for unbounded lists."""

    SCHEMA = "_SCHEMA"

    @property
    def file_name(self) -> str:
        return f"{self.location.name}.json"

    def replace(
        self, document: DataFrame, sidecars: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Write the single row of `document` as JSON, and each sidecar table as a folder of JSON Lines files."""
        with self.new_version(FULL) as folder:
            document.write.options(**JSON_OPTIONS).json(folder.path)
            (part_file,) = folder.glob("part-*.json")
            part_file.rename(self.file_name)
            (folder / self.SCHEMA).create(document.schema.json())
            for name, rows in (sidecars or {}).items():
                rows.write.options(**JSON_OPTIONS).json((folder / name).path)

    def file(self, sidecar_name: str | None = None) -> Location:
        return self.require_current()[-1].folder / (sidecar_name or self.file_name)

    def read(
        self, schema: StructType | None = None, sidecar_name: str | None = None
    ) -> DataFrame:
        """Read the document or a sidecar table. `schema` defaults to the schema the document was written with."""
        schema = schema or StructType.fromJson(
            json.loads(self.file(self.SCHEMA).read_text())
        )
        reader = self.location.spark.read.schema(schema).options(
            **JSON_OPTIONS, mode="FAILFAST"
        )
        return reader.json(self.file(sidecar_name).pattern)
