"""Streaming results match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, replace

import pytest

from citeshelf.cli import main
from citeshelf.plans.index import REPORTS
from citeshelf.settings import EXAMPLE_SETTINGS
from citeshelf.sources.inputs import InputReader
from citeshelf.streaming import sinks
from citeshelf.streaming.tables import LiveTables
from tests.building import (
    HOSPITAL,
    day,
    write_input_file,
    make_page,
    work,
    write_data_folder,
)
from tests.comparing import assert_matches_sql, rows_of
from tests.odd_tables import make_edge_case_tables
from tests.stopping import fail_after_commit, fail_before_commit

EPOCH_FILE_TIMES = (0, 0)


@pytest.mark.parametrize(
    ("stream", "source", "table", "report"),
    [
        ("works", "works", "live_works", "stream_latest_works"),
        ("journals", "raw_sources", "live_journals", "stream_journal_metadata"),
        ("citations", "works", "live_citations", "stream_citation_counts"),
        ("queue", "raw_works", "lookup_queue", "stream_reference_queue"),
    ],
)
def test_upserts_are_correct_after_failures_replays_and_compaction(
    spark, workspace, tmp_path, monkeypatch, stream, source, table, report
):
    monkeypatch.setattr(sinks, "MAX_VERSIONS_TO_COMBINE", 2)
    tables = make_edge_case_tables(seed=2)
    batches = [tables[source][start::4] for start in range(4)]
    data_dir = write_data_folder(tmp_path / "data", **tables | {source: batches[0]})
    live_tables = LiveTables(
        InputReader(spark, data_dir), workspace.root, files_per_batch=1
    )

    with fail_before_commit(table):
        live_tables.start(stream).awaitTermination()
    with fail_after_commit(table):
        live_tables.start(stream).awaitTermination()
    write_input_file(data_dir, source, batches[1])
    write_input_file(data_dir, source, batches[2])
    live_tables.start(stream).awaitTermination()
    os.utime(write_input_file(data_dir, source, batches[3]), times=EPOCH_FILE_TIMES)

    for _ in range(2):
        assert_matches_sql(
            REPORTS[report](spark, data_dir, workspace.root.path), data_dir, report
        )
    assert [
        version.kind for version in getattr(live_tables, stream).stored.current()
    ] == ["full", "added"]


@pytest.mark.parametrize(
    ("report", "source", "lookup"),
    [
        ("stream_citation_counts", "works", "catalog"),
        ("stream_reference_queue", "raw_works", "known_ids"),
    ],
)
def test_static_lookups_are_rebuilt_only_when_inputs_change(
    spark, workspace, tmp_path, report, source, lookup
):
    data_dir = write_data_folder(
        tmp_path / "data", referenced_works=[work("R1", issn_l="1")]
    )
    lookup_table = getattr(
        LiveTables(InputReader(spark, data_dir), workspace.root), lookup
    ).stored
    for cited_id in ("R1", "unknown"):
        write_input_file(data_dir, source, [work("W", referenced_works=[cited_id])])
    REPORTS[report](spark, data_dir, workspace.root.path, files_per_batch=1)
    assert len(lookup_table.history()) == 1

    write_input_file(data_dir, "referenced_works", [work("R2", issn_l="2")])
    write_input_file(data_dir, source, [work("W", referenced_works=["R2"])])
    assert_matches_sql(
        REPORTS[report](spark, data_dir, workspace.root.path, files_per_batch=1),
        data_dir,
        report,
    )
    assert len(lookup_table.history()) == 2


def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_VERSIONS_TO_COMBINE", 2)
    data_dir = write_data_folder(
        tmp_path / "data", works=[work(uuid.uuid4().hex) for _ in range(5000)]
    )
    REPORTS["stream_latest_works"](spark, data_dir, workspace.root.path)
    for i in range(3):
        write_input_file(
            data_dir, "works", [work("W", cited_by_count=i, retrieved_at=day(i))]
        )
    latest_df = REPORTS["stream_latest_works"](
        spark, data_dir, workspace.root.path, files_per_batch=1
    )
    assert_matches_sql(latest_df, data_dir, "stream_latest_works")
    sink_table = LiveTables(InputReader(spark, data_dir), workspace.root).works.stored
    assert [(version.number, version.kind) for version in sink_table.current()] == [
        (1, "added"),
        (6, "from4"),
    ]
    assert [version.number for version in sink_table.superseded()] == [2, 3, 4, 5]


def test_pages_are_appended_exactly_once_across_restarts(spark, workspace, tmp_path):
    pages = sorted(
        make_edge_case_tables(seed=2)["work_pages"],
        key=lambda row: row[2],
        reverse=True,
    )
    data_dir = write_data_folder(tmp_path / "data")
    for batch in (pages[:20], pages[20:], []):
        write_input_file(data_dir, "work_pages", batch)
        ingested_df = REPORTS["stream_ingest_pages"](
            spark, data_dir, workspace.root.path
        )
        assert_matches_sql(ingested_df, data_dir, "stream_ingest_pages")

    (data_dir / "settings.json").write_text(
        json.dumps(asdict(replace(EXAMPLE_SETTINGS, home_ids=[HOSPITAL])))
    )
    with pytest.raises(ValueError, match="other home ids"):
        REPORTS["stream_ingest_pages"](spark, data_dir, workspace.root.path)


def test_running_stream_ingests_new_json_files(spark, workspace, tmp_path):
    landing_dir = tmp_path / "work_pages"
    landing_dir.mkdir()
    live_tables = LiveTables(
        InputReader(spark, tmp_path), workspace.root, every="100 milliseconds"
    )
    query = live_tables.start("pages")
    try:
        for number in (1, 2):
            (landing_dir / "arriving").write_text(
                make_page(number, {"id": f"W{number}"})[1]
            )
            (landing_dir / "arriving").rename(landing_dir / f"{number}.json")
            # The first call may return based on a file listing that started before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(live_tables.page_rows(), "id") == [("W1",), ("W2",)]


def test_cli_stream_processes_all_available_input(spark, odd_folder, workspace):
    assert (
        main(["stream", "citations", f"--data={odd_folder}", f"--out={workspace.root}"])
        == 0
    )
    counts_df = LiveTables(
        InputReader(spark, odd_folder), workspace.root
    ).citations.read()
    assert_matches_sql(counts_df, odd_folder, "stream_citation_counts")
