"""Tests for the corpus pipeline. The toxic examples are synthetic."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from citeshelf.llm import documents, pieces, simhash
from citeshelf.sources.scratch import materialize
from tests.comparing import rows_of
from tests.llm.texts import make_lines, make_text

QUESTION = make_text(50, 20)


@pytest.fixture
def folder_of(frame, tmp_path):
    def write_inputs(df: DataFrame) -> Path:
        df.write.parquet(str(tmp_path / "documents.parquet"))
        frame("doc_id long, toxic int", [(0, 0), (None, None)]).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        frame("item_id long, text string", [(0, QUESTION)]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return tmp_path

    return write_inputs


def test_each_stage_processes_output_of_previous_stage(spark, frame, folder_of):
    texts = [
        "\n".join(make_lines(1, 30)),
        "You stupid clown. I will hurt you.\n" + "\n".join(make_lines(2, 30)),
        "\n".join(make_lines(2, 30)),
        "\n".join(make_lines(1, 30)),
        "\n".join([*make_lines(3, 30), *make_lines(1, 30)]),
        make_text(4, 300),
        make_text(4, 300).replace("k", "K"),
        f"{make_text(5, 50)} {QUESTION}",
    ]
    docs = frame(
        "doc_id long, text string, n_chars long",
        [(n, text, len(text)) for n, text in enumerate(texts)],
    )
    input_dir, ids_by_stage = folder_of(docs), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows_of(docs, "doc_id")])
    assert ids_by_stage == [
        [0, 2, 3, 4, 5, 6, 7],
        [0, 2, 4, 5, 6, 7],
        [0, 2, 4, 5, 7],
        [0, 2, 4, 5],
    ]
    assert [text == texts[doc_id] for doc_id, text, _ in rows_of(docs)] == [
        True,
        True,
        False,
        True,
    ]
    assert docs.filter(F.length("text") != F.col("n_chars")).isEmpty()

    processor = pieces.load_model(spark).value.processor
    expected = [(doc_id, processor.encode(text)) for doc_id, text, _ in rows_of(docs)]
    assert rows_of(corpus_pipeline.run(spark, input_dir), "doc_id", "ids") == expected


def test_drops_near_duplicates_after_line_dedup_removes_shared_lines(
    spark, documents, folder_of
):
    texts = ["\n".join(make_lines(seed, 60)) for seed in range(100)]
    docs = documents(
        [*texts, *(f"{text[:1500]}changed{text[1500:]}" for text in texts)]
    )
    input_dir = folder_of(docs)
    line_deduped_df = materialize(
        corpus_pipeline.drop_repeated_lines(spark, docs, input_dir)
    )
    retained_ids = rows_of(
        corpus_pipeline.drop_near_duplicates(spark, line_deduped_df, input_dir),
        "doc_id",
    )
    assert (
        retained_ids == rows_of(simhash.drop_near_duplicates(docs), "doc_id")
        and 100 <= len(retained_ids) < 150
    )

    unrelated_docs = documents(make_text(seed, 30) for seed in range(200))
    assert simhash.drop_near_duplicates_by_original(unrelated_docs, docs).count() == 200


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("line_dedup", [6]),
        ("simhash_near_dedup", [None, 2, 3, 5, 6]),
        ("benchmark_decontamination", []),
    ],
)
def test_each_filter_preserves_edge_case_values_and_conflicting_columns(
    spark, odd_documents, folder_of, name, dropped
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, odd_documents, folder_of(odd_documents)
    )
    input_counts = Counter(rows_of(odd_documents))
    output_counts = Counter(rows_of(filtered_df))
    assert filtered_df.dtypes == odd_documents.dtypes and output_counts <= input_counts
    assert [row[0] for row in (input_counts - output_counts).elements()] == dropped


def test_pipeline_handles_edge_case_rows(spark, odd_documents, folder_of):
    tokens_df = corpus_pipeline.run(
        spark, folder_of(odd_documents.withColumn("n_chars", F.lit(None).cast("long")))
    )
    assert rows_of(tokens_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in (None, -8, 1, 4, 5, 7, 7, 9, 2**62)
    ]


def test_pipeline_handles_empty_table(spark, odd_documents, folder_of):
    assert corpus_pipeline.run(spark, folder_of(odd_documents.limit(0))).isEmpty()
