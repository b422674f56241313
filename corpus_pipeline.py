"""Five-stage pipeline that converts raw documents to training tokens.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also contains the `labels`
and `benchmark` tables. All stages except the last preserve the input columns. Every stage treats null text as empty,
distinguishes rows with duplicate or null IDs by their text, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeshelf.llm import decontamination, line_dedup, reports, simhash, toxicity
from citeshelf.llm.documents import read_table
from citeshelf.sources.scratch import materialize, materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Long texts are scored without
    truncation. Other columns pass through unchanged, regardless of their names.
    """
    return toxicity.drop_toxic(docs, reports.toxicity_model(spark, docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line sequences that also occur under a lower ID, drop documents left empty, and recompute `n_chars`.

    Null and empty input texts are kept, and duplicate rows are not deduplicated against each other. Long texts are
    processed without truncation. Other columns pass through unchanged, regardless of their names.
    """
    deduped_df = line_dedup.deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Line deduplication has already removed the content that near-duplicates share, so documents are clustered first by
    their original text in `sf_dir`, then by their current text. Null, empty and blank texts form one cluster, as do
    duplicate rows. Long texts are not truncated. Other columns pass through unchanged, regardless of their names.
    """
    simhash_params = {"shingle_words": 3, "max_distance": 2}
    first_pass_df = simhash.drop_near_duplicates_by_original(
        docs, read_table(spark, sf_dir, "documents"), **simhash_params
    )
    return simhash.drop_near_duplicates(first_pass_df, **simhash_params)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Long texts are searched without
    truncation. Other columns pass through unchanged, regardless of their names.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and return `doc_id`, `n_tokens`, `ids` and `round_trip`.

    Null and empty texts produce no token IDs, and duplicate rows produce identical ones. Long texts are encoded without
    truncation. Other columns are dropped.
    """
    return reports.encoded_and_verified(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the checkpoint directory and deleted once the next is written.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as checkpoints:
        for _, stage in filter_stages:
            with checkpoints.pop_all():
                docs = checkpoints.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(last_stage(spark, docs, sf_dir))
