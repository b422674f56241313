"""Lookup tables for stream-static joins, materialized once instead of recomputed in every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from citeshelf.operators.joins import prefilter_by_keys
from citeshelf.sources.files import Location
from citeshelf.sources.inputs import InputReader, digest
from citeshelf.sources.keyed import KeyedTable


class MaterializedLookup:
    """A table with one row per `id`, derived from input tables and rebuilt only when their files change."""

    def __init__(
        self,
        location: Location,
        schema: StructType,
        reads: Sequence[str],
        derive: Callable[..., DataFrame],
    ) -> None:
        self.stored = KeyedTable(location, schema, "id")
        self.reads = reads
        self.derive = derive

    def rows_for(self, ids: DataFrame, inputs: InputReader) -> DataFrame:
        """Return a superset of the rows matching the materialized `ids`, skipping Parquet pages that cannot match."""
        self.stored.origin = digest(inputs.fingerprints(self.reads))
        if not self.stored.is_usable():
            tables = [inputs[name] for name in self.reads]
            self.stored.replace(
                self.derive(*tables),
                expected_rows=sum(table.count() for table in tables),
            )
        return prefilter_by_keys(self.stored.around(ids), ids)
