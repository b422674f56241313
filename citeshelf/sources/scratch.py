"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeshelf.sources.files import Location
from citeshelf.sources.formats import empty_dataframe


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. In local mode, fall back to a temporary directory that Spark cleans up."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return checkpoint_dir or f"file://{SparkFiles.getRootDirectory()}"


def _new_name() -> str:
    return f"citeshelf-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create an empty directory on shared storage that exists for the lifetime of the application."""
    return Location(spark, _checkpoint_root(spark)).new_temporary_folder(_new_name())


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute the rows once and return them as a Parquet scan. `codec` defaults to the session's compression codec.

    Unlike caching, this survives executor loss, truncates lineage and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(
        rows, create_scratch_dir(rows.sparkSession) / "rows", codec
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows and delete the files when the block exits. Use instead of `materialize` for large data."""
    spark = rows.sparkSession
    with Location(spark, _checkpoint_root(spark)).passing_folder(_new_name()) as folder:
        yield _materialize_to_parquet(rows, folder / "rows")


def _materialize_to_parquet(
    rows: DataFrame, location: Location, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(location.path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.pattern)


def split_by_hash(rows: DataFrame, key: str, n_splits: int) -> list[DataFrame]:
    """Hash-partition the rows by `key`. The input is computed once, and each split then reads only its own files."""
    if n_splits < 1:
        raise ValueError("There must be at least one portion.")
    if n_splits == 1:
        return [rows]
    spark = rows.sparkSession
    location = create_scratch_dir(rows.sparkSession) / "rows"
    hashed_df = rows.withColumn("portion", F.pmod(F.xxhash64(key), F.lit(n_splits)))
    hashed_df.write.partitionBy("portion").parquet(location.path)
    reader = spark.read.schema(rows.schema)
    folders = [location / f"portion={i}" for i in range(n_splits)]
    return [
        (
            reader.parquet(folder.pattern)
            if folder.exists()
            else empty_dataframe(spark, rows.schema)
        )
        for folder in folders
    ]
