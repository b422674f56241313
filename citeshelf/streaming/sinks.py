"""Streaming sinks that write micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from citeshelf.sources.files import Location
from citeshelf.sources.tables import ParquetTable, Version

MAX_VERSIONS_TO_COMBINE = 16


def with_checkpoint_and_trigger(
    writer: DataStreamWriter, location: Location, every: str | None
) -> DataStreamWriter:
    """Set the trigger and store the checkpoint inside the table's folder, so the two are always reset together.

    `every` is the processing-time trigger interval. Without it, the stream processes all available files and stops.
    """
    writer = writer.option("checkpointLocation", (location / "_progress").path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def _select_versions_to_compact(versions: list[Version]) -> list[Version]:
    """Select the last two versions, then add earlier ones while each is at most twice the total size selected so far."""
    sizes = [version.folder.size() for version in versions]
    start = len(versions) - 2
    while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
        start -= 1
    return versions[start:]


class UpsertTable:
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    `combine` reduces any number of rows to one per key, and must be commutative and associative. This lets each
    micro-batch append only its own rows instead of rewriting the table, and handles late data without a watermark.
    Readers merge the stored batches. When too many accumulate, the recent ones are compacted into one version.
    A larger, older version is included only once the newer ones reach a comparable total size.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.stored = ParquetTable(location, schema)
        self.combine = combine

    def read(self) -> DataFrame:
        versions = self.stored.current()
        rows = self.stored.read(versions)
        return self.combine(rows) if len(versions) > 1 else rows

    def follow(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start upserting `transform(batch)` for each micro-batch. A committed batch replayed on restart is skipped."""

        def upsert(batch: DataFrame, batch_id: int) -> None:
            tag = f"batch{batch_id}"
            versions = self.stored.current()
            if not versions or versions[-1].tag != tag:
                versions.append(self.stored.append(self.combine(transform(batch)), tag))
            if len(versions) > MAX_VERSIONS_TO_COMBINE:
                to_compact = _select_versions_to_compact(versions)
                self.stored.fold(
                    self.combine(self.stored.read(to_compact)), to_compact[0], tag
                )

        return with_checkpoint_and_trigger(
            stream.writeStream.foreachBatch(upsert), self.stored.location, every
        ).start()
