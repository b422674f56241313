"""I/O helpers and options for Parquet and machine-generated CSV and JSON files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from citeshelf.sources.files import VISIBLE_FILES_GLOB, Location, MissingInputError

# RFC 4180 quoting with no trimming or normalisation, so that any title round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unquoted empty cells and this sentinel are read as null. The default would also turn quoted empty strings into null.
CSV_NULL = "\uffff null \uffff"

# Multiline CSV is not splittable, so keep each file small enough for a single task to read.
CSV_ROWS_PER_FILE = 1_000_000

ROWS_PER_GROUP, ROWS_PER_PAGE = 16_384, 512

# IDs and small row groups gain little from dictionary encoding, so rely on the compression codec instead.
CODEC, KEYED_CODEC_LEVEL = "zstd", 9

JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxStringLen": 2**31 - 1,
}


def data_skipping_options(key: str) -> dict[str, object]:
    """Returns Parquet write options tuned for key lookups: small row groups and pages, and a Bloom filter."""
    return {
        "compression": CODEC,
        "parquet.compression.codec.zstd.level": KEYED_CODEC_LEVEL,
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": ROWS_PER_GROUP,
        f"parquet.bloom.filter.fpp#{key}": 0.0001,
    }


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def write_csv(df: DataFrame, folder: Location) -> None:
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(
        folder.path
    )


def read_csv(locations: Sequence[Location], schema: StructType) -> DataFrame:
    """Reads the columns in the CSV header with their types from `schema`. Undeclared columns are read as strings.

    Types are not inferred, so an ISSN stays a string and a journal title of "NA" is preserved. A value that does not
    match its type fails the read.
    """
    paths = [location.pattern for location in locations]
    reader = locations[0].spark.read.options(
        **CSV_OPTIONS,
        nullValue=CSV_NULL,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )
    types = {field.name: field.dataType for field in schema}
    header = reader.csv(paths).columns
    return reader.schema(
        StructType(
            [StructField(name, types.get(name, StringType())) for name in header]
        )
    ).csv(paths)


def read_parquet(
    location: Location, schema: StructType | None = None, glob: str = VISIBLE_FILES_GLOB
) -> DataFrame:
    """Reads the Parquet files matching `glob` into one DataFrame, resolving columns by name.

    Columns missing from older files are null in their rows. Passing a schema avoids reading every footer.
    """
    if not location.has_files(glob):
        raise MissingInputError(
            f"There are no {'data' if glob == VISIBLE_FILES_GLOB else glob} files at {location}."
        )
    reader = location.spark.read.option("pathGlobFilter", glob)
    reader = (
        reader.option("mergeSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.parquet(location.pattern)
