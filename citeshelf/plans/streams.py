"""Streaming reports that process all available files, then stop. With an `output_dir`, the next run resumes there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import journals, records
from citeshelf.sources.inputs import InputReader
from citeshelf.streaming.tables import FILES_PER_BATCH, LiveTables


def _run_stream_to_completion(
    stream: str, spark: SparkSession, data_dir: str, output_dir: str | None, files: int
) -> LiveTables:
    live_tables = LiveTables(
        InputReader(spark, data_dir),
        Workspace(spark, output_dir).root,
        files_per_batch=files,
    )
    live_tables.start(stream).awaitTermination()
    return live_tables


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append works from newly landed pages, ingesting each page exactly once."""
    works = records.select_flat_works(
        _run_stream_to_completion(
            "pages", spark, data_dir, output_dir, files_per_batch
        ).page_rows()
    )
    output_columns = [
        "id",
        "publication_year",
        "issn_l",
        "is_oa",
        "cited_by_count",
        "n_home_authorships",
        "retrieved_at",
    ]
    return works.select("page_id", "pos", *output_columns)


def stream_latest_works(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest version of each work, handling duplicate and late-arriving records."""
    works = _run_stream_to_completion(
        "works", spark, data_dir, output_dir, files_per_batch
    ).works.read()
    return works.select(
        "id",
        "display_name",
        "issn_l",
        "cited_by_count",
        "is_oa",
        "retrieved_at",
        "first_retrieved_at",
    )


def stream_journal_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain one metadata row per journal."""
    metadata = _run_stream_to_completion(
        "journals", spark, data_dir, output_dir, files_per_batch
    ).journals.read()
    return metadata.select("issn_l", "id", *journals.DETAIL_COLUMNS, "retrieved_at")


def stream_citation_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain citation counts per journal and citing year."""
    return _run_stream_to_completion(
        "citations", spark, data_dir, output_dir, files_per_batch
    ).citations.read()


def stream_reference_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enqueue each newly cited work once, so only new references need a lookup."""
    return _run_stream_to_completion(
        "queue", spark, data_dir, output_dir, files_per_batch
    ).queue.read()
