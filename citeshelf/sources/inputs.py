"""Reads input tables from the data directory used by all jobs and reports."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeshelf.operators.joins import prefilter_by_keys
from citeshelf.settings import EXAMPLE_SETTINGS, Settings
from citeshelf.sources import hand_kept, pages, schemas
from citeshelf.sources.files import Location, MissingInputError
from citeshelf.sources.formats import empty_dataframe, read_parquet
from citeshelf.sources.scratch import materialize

# Correction tables are optional and only need to exist once there is a correction to apply.
CORRECTION_TABLES = (
    "title_overrides",
    "author_overrides",
    "publisher_aliases",
    "excluded_book_sources",
)

# Fallback paths to each table's raw landed or manually edited files, used when NAME.parquet does not exist.
RAW_INPUT_PATHS = {
    "work_pages": "work_pages",
    "raw_works": "work_pages",
    "referenced_works": "cited_pages",
    "raw_sources": "source_pages",
    "target_lists": "target_lists",
    "org_chart": "org_chart.csv",
    "school_patterns": "school_patterns.csv",
} | {name: f"{name}.csv" for name in CORRECTION_TABLES}

_PAGE_PARSERS = {
    "work_pages": lambda df: df,
    "raw_works": pages.work_records,
    "referenced_works": pages.citable_works,
    "raw_sources": pages.source_records,
}


def read_work_files(folder: Location, glob: str = "page_*.parquet") -> DataFrame:
    """Reads a fetcher's per-page work files into one DataFrame, allowing for columns added over time."""
    return read_parquet(folder, schemas.WORKS, glob)


def _candidate_paths(name: str) -> list[str]:
    return [path for path in (f"{name}.parquet", RAW_INPUT_PATHS.get(name)) if path]


class InputReader:
    """Reads the input tables by name, with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = Location(spark, str(data_dir))

    @cached_property
    def settings(self) -> Settings:
        file = self.folder / "settings.json"
        return (
            Settings.from_json(file.read_text()) if file.exists() else EXAMPLE_SETTINGS
        )

    def _find(self, name: str) -> Location | None:
        return next(
            (
                self.folder / path
                for path in _candidate_paths(name)
                if (self.folder / path).exists()
            ),
            None,
        )

    def locate(self, name: str) -> Location | None:
        """Returns a table's location, or None for a missing correction table."""
        location = self._find(name)
        if location is None and name not in CORRECTION_TABLES:
            raise MissingInputError(
                f"The input '{name}' is missing: {self.folder} has no {' or '.join(_candidate_paths(name))}."
            )
        return location

    def __getitem__(self, name: str) -> DataFrame:
        location = self.locate(name)
        schema = schemas.INPUT_SCHEMAS.get(name)
        if location is None:
            return empty_dataframe(self.spark, schema)
        if location.name.endswith(".parquet"):
            return read_parquet(location, schema)
        if name in _PAGE_PARSERS:
            parsed = _PAGE_PARSERS[name](pages.read_page_files(location))
            # The catalog is counted before it is joined. Materialize its few columns to avoid parsing it twice.
            return materialize(parsed) if name == "referenced_works" else parsed
        if name == "target_lists":
            return hand_kept.read_files(location)
        return hand_kept.read_table(location, schema.names if schema else None)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Reads a table as a streaming file source."""
        location = self.locate(name)
        # By default, a file stream ignores files more than a week older than the newest one it has seen.
        options = {"maxFileAge": "36500d"} | (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        if not location.name.endswith(".parquet"):
            return _PAGE_PARSERS[name](
                pages.read_page_files(location, streaming=True, **options)
            )
        # A file stream treats a plain path as a directory. Use a glob to also support single-file tables.
        path_glob = f"{self.folder.pattern}/{{{location.name}}}"
        return (
            self.spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
            .options(**options)
            .parquet(path_glob)
        )

    def files(self, name: str) -> DataFrame:
        """Lists a table's files as `file_name` and a `fingerprint` of the path, size and modification time."""
        listing = self.spark.read.load(
            self.locate(name).pattern, "binaryFile", recursiveFileLookup=True
        )
        fingerprint = F.xxhash64("path", "length", "modificationTime")
        return listing.select("_metadata.file_name", fingerprint.alias("fingerprint"))

    def rows_in(self, name: str, files: DataFrame) -> DataFrame:
        """Reads all rows in `files` from a Parquet or paged table. The result may include rows from other files.

        If there are few enough files for `prefilter_by_keys` to push down their names, the scan skips all other files.
        """
        location = self.locate(name)
        is_parquet = location.name.endswith(".parquet")
        df = (
            read_parquet(location, schemas.INPUT_SCHEMAS[name])
            if is_parquet
            else pages.read_page_files(location)
        )
        filtered = prefilter_by_keys(
            df.select("*", "_metadata.file_name"), files.select("file_name")
        ).select(*df.columns)
        return filtered if is_parquet else _PAGE_PARSERS[name](filtered)

    def fingerprints(self, names: Collection[str]) -> dict[str, int | None]:
        """Maps each table to a hash of its file paths, sizes and modification times, or to None if it has no files."""
        listings = [
            self.files(name).withColumn("table", F.lit(name))
            for name in names
            if self._find(name)
        ]
        combined_hash = F.bit_xor("fingerprint")
        table_hashes = (
            reduce(DataFrame.union, listings)
            .groupBy("table")
            .agg(combined_hash)
            .collect()
            if listings
            else []
        )
        return dict.fromkeys(names) | dict(table_hashes)


def digest(*values: object) -> str:
    """Returns a short hash of the given fingerprints and settings, for use as a version tag."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]
