"""Readers for manually maintained CSV files.

A lookup table is a single file of any size, read with Spark's CSV reader. That reader applies one header to all
input files, but each target list has its own columns and column order. Target lists are therefore loaded as one row
per file and parsed with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, let
from citeshelf.functions.text import non_empty, strip
from citeshelf.sources.files import Location

# Possessive quantifiers keep matching linear and non-recursive, regardless of cell length.
_CELL_PATTERN = r'(?:[ \t]*+"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\n|\z)"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_LENIENT_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}


def read_files(location: Location) -> DataFrame:
    """Returns one row with `file_name` and `content` per CSV file at `location`."""
    files = (
        location.spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(location.pattern)
    )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return files.select(file_name.alias("file_name"), "content")


def _decode_content() -> Column:
    return F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), _BYTE_ORDER_MARK, ""
    )


def _split_cells(record: ColumnOrName) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )


def _parse_cell(raw_cell: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unquoted = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.like('"%"'), strip(unquoted)).otherwise(cell)

    return let(let(strip(raw_cell), unquote), non_empty)


def _parse_header(text: ColumnOrName) -> Column:
    return F.transform(
        _split_cells(F.regexp_extract(text, _RECORD_PATTERN, 1)), _parse_cell
    )


def parse_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parses CSV contents into `file_name` and `columns`, dropping records in which all of `columns` are null.

    Strips the byte-order mark, replaces invalid bytes with U+FFFD and trims cells. A cell is null if it is empty,
    missing from a short record, or its column is not in the file's header.
    """
    positions = let(
        _parse_header("text"),
        lambda header: F.array(*[F.array_position(header, name) for name in columns]),
    )
    raw_records = (
        files.select("file_name", _decode_content().alias("text"))
        .withColumn("places", positions.cast("array<int>"))
        .select(
            "file_name",
            "places",
            F.posexplode(F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 1)),
        )
        .filter("pos > 0")
    )
    values = let(
        _split_cells("col"),
        lambda cells: F.transform(
            "places", lambda pos: _parse_cell(F.get(cells, pos - 1))
        ),
    )
    non_blank = F.filter(F.array(values), lambda record: F.exists(record, F.isnotnull))
    records = raw_records.select("file_name", F.explode(non_blank).alias("values"))
    return records.select(
        "file_name", *[F.get("values", i).alias(name) for i, name in enumerate(columns)]
    )


def files_without_column(files: DataFrame, column: str) -> DataFrame:
    """Returns the names of files whose header is missing `column`, including empty files."""
    return files.filter(
        F.array_position(_parse_header(_decode_content()), column) == 0
    ).select("file_name")


def read_table(file: Location, columns: Sequence[str] | None = None) -> DataFrame:
    """Reads a manually maintained CSV file as strings, selecting `columns` or, by default, all named columns.

    Cells are cleaned as in `parse_files`.
    """
    first_line = (
        file.spark.read.options(**_LENIENT_CSV_OPTIONS).csv(file.pattern).first() or ()
    )
    header = [
        (cell or "").removeprefix("\ufeff").strip().strip('"').strip()
        for cell in first_line
    ]
    missing = [name for name in columns or () if any(header) and name not in header]
    if missing:
        raise ValueError(f"The header of {file} lacks {', '.join(missing)}.")
    names = columns or list(dict.fromkeys(filter(None, header)))
    if not any(header):
        return file.spark.range(0).select(
            *[F.lit(None).cast("string").alias(name) for name in names]
        )
    positional_schema = ", ".join(f"cell{i} string" for i in range(len(header)))
    raw_df = (
        file.spark.read.options(**_LENIENT_CSV_OPTIONS, header=True)
        .schema(positional_schema)
        .csv(file.pattern)
    )
    values = [non_empty(strip(f"cell{header.index(name)}")) for name in names]
    return raw_df.filter(F.coalesce(*values).isNotNull()).select(*values).toDF(*names)


def target_entries(files: DataFrame) -> DataFrame:
    """Returns `file_name`, `issn_l` and the listed `title` for each journal on the target lists, keeping duplicates."""
    return parse_files(files, ["issn_l", "title"]).dropna(subset="issn_l")
