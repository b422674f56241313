"""Helpers for the documents table shared by all operators: `doc_id`, `text` and any other columns.

Operators read only those two columns, so other columns may have any name. Null text is treated as empty. A document
is identified by the composite key of id and text: rows with the same id, or a null id, are distinguished by their
text, and rows that match on both are duplicates of one document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, struct_of
from citeshelf.operators.joins import fits_broadcast
from citeshelf.sources.files import Location
from citeshelf.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (Location(spark, str(data_dir)) / f"{name}.parquet").pattern
    )


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and null text with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build the document key, which sorts by `doc_id`. Using a struct makes joins null-safe on its fields.

    The hash is nullable to match the schema of a materialized key. Joining the two therefore needs no cast, which
    would hide the existing partitioning from Spark.
    """
    return struct_of(
        doc_id="doc_id", text_hash=F.when(F.col("text") != "", F.xxhash64("text"))
    )


def is_held_out(folds: int) -> Column:
    """Return whether `doc_id` hashes to the one fold out of `folds` held out from training. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0,
        F.lit(False),
    )


def pack_with_key(documents: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct next to `key`, to avoid name collisions with an operator's columns."""
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))


def select_with_barrier(rows: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Select columns behind an optimizer barrier so downstream filters and generators do not recompute them."""
    return rows.select(F.inline(F.array(struct_of(**columns))))


def materialize_for_join(narrow_df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and hint a broadcast join if it has few enough rows, else a sort-merge join."""
    materialized = materialize(narrow_df)
    return (
        F.broadcast(materialized)
        if fits_broadcast(materialized.count())
        else materialized.hint("merge")
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in the `key` column of `excluded`."""
    return (
        pack_with_key(documents)
        .join(materialize_for_join(excluded.select("key")), "key", "left_anti")
        .select("row.*")
    )
