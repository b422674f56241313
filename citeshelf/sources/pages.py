"""Read and parse landed catalog responses: JSON pages of the form {"meta": {...}, "results": [record, ...]}.

Each page is split into one JSON string per record, and each record is then parsed independently, so a
malformed record cannot affect the others on the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from citeshelf.functions.columns import ColumnOrName, let, named
from citeshelf.functions.json_text import from_json_strict
from citeshelf.functions.text import has_text
from citeshelf.sources import schemas
from citeshelf.sources.files import Location

_PAGE_SCHEMA = "struct<meta: struct<next_cursor: string>, results: array<string>>"


def read_page_files(
    folder: Location, streaming: bool = False, **options: object
) -> DataFrame:
    """Read one page per JSON file, with a hash of the file name as its id and the modification time as `retrieved_at`."""
    reader = folder.spark.readStream if streaming else folder.spark.read
    files = (
        reader.format("text")
        .options(wholetext=True, pathGlobFilter="*.json", **options)
        .load(folder.pattern)
    )
    return files.select(
        F.xxhash64("_metadata.file_name").alias("page_id"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("retrieved_at"),
    )


def decode_page(body: ColumnOrName) -> Column:
    """Parse a page into `meta` and the JSON strings in `results`. Returns null unless the body is one complete object."""
    return from_json_strict(body, _PAGE_SCHEMA)


def _parse_funder_list(funders: Column) -> Column:
    """Parse funders, which the catalog sends either as an array or as an object with that array under `awards`."""
    array_type = schemas.FUNDERS.simpleString()
    return F.coalesce(
        F.try_variant_get(funders, "$.awards", array_type),
        F.try_variant_get(funders, "$", array_type),
    )


def decode_funders(record_json: ColumnOrName) -> Column:
    """Parse only the `funders` field of a work record."""
    return let(
        F.from_json(record_json, "funders variant"),
        lambda record: _parse_funder_list(record["funders"]),
    )


def decode_work(record_json: ColumnOrName) -> Column:
    """Parse a work record as `schemas.WORK_RECORD`. Missing keys become null and unknown keys are ignored."""
    raw_record = F.from_json(
        record_json, schemas.record(schemas.WORK_RECORD, funders=VariantType())
    )
    return let(
        raw_record,
        lambda record: record.withField(
            "funders", _parse_funder_list(record["funders"])
        ),
    )


def decode_source(record_json: ColumnOrName) -> Column:
    return F.from_json(record_json, schemas.SOURCE_RECORD)


def record_texts(pages: DataFrame) -> DataFrame:
    """Explode parseable pages into one row per record, with its JSON `text` and the page's `retrieved_at`."""
    return pages.select(
        F.explode(decode_page("body")["results"]).alias("text"), "retrieved_at"
    )


def _records_with_id(pages: DataFrame, record: Column) -> DataFrame:
    with_id = F.filter(F.array(record), lambda decoded: has_text(decoded["id"]))
    return record_texts(pages).select(F.inline(with_id), "retrieved_at")


def work_records(pages: DataFrame) -> DataFrame:
    """Extract nested work records from the pages, dropping those without an id."""
    return _records_with_id(pages, decode_work("text"))


def citable_works(pages: DataFrame) -> DataFrame:
    """Extract the id, journal, publication year and retrieval time of each work record."""
    source = F.col("primary_location.source")
    return work_records(pages).select(
        "id",
        *named(issn_l=source["issn_l"], source_name=source["display_name"]),
        "publication_year",
        "retrieved_at",
    )


def source_records(pages: DataFrame) -> DataFrame:
    """Extract nested journal records from the pages, dropping those without an id."""
    return _records_with_id(pages, decode_source("text"))
