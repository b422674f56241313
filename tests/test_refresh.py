"""Tests for the refresh job, its overview and unit documents, and the CLI."""

from __future__ import annotations

import json
import re
from datetime import datetime
from pathlib import Path
from threading import Barrier

import pytest

from citeshelf.cli import main
from citeshelf.jobs import dashboards, refresh
from citeshelf.jobs.overlap import run_in_dependency_order
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import documents
from citeshelf.plans.corpus import Corpus
from citeshelf.plans.index import REPORTS
from citeshelf.sources.files import MissingInputError
from citeshelf.sources.inputs import InputReader
from tests.building import day, write_input_file, make_page, work, write_data_folder
from tests.comparing import assert_matches_sql, rows_of, run_reference_sql
from tests.odd_tables import make_edge_case_tables
from tests.stopping import fail_after_commit, fail_before_commit

UNIT_STAGES = ["classify", "credits", "log", "worklists", "unit_tallies", "unit_pages"]


def load(document) -> dict:
    return json.loads(document.file().read_text())


def filter_and_sort_rows(
    rows: list[dict], sort_by: str = "rank", **filters: str
) -> list[dict]:
    """Return the rows matching `filters`, sorted by `sort_by`, with the filter columns dropped."""
    matching = sorted(
        (row for row in rows if filters.items() <= row.items()),
        key=lambda row: row[sort_by],
    )
    return [
        {name: row[name] for name in row if name not in filters} for row in matching
    ]


@pytest.fixture(scope="module")
def expected(odd_folder, tmp_path_factory) -> Path:
    """Write the edge-case tables to a data folder, replacing `works` with the refreshed corpus."""
    tables = make_edge_case_tables(seed=1) | {
        "works": run_reference_sql(odd_folder, "refreshed_works")
    }
    return write_data_folder(tmp_path_factory.mktemp("expected"), **tables)


@pytest.fixture(scope="module")
def refreshed(spark, odd_folder, tmp_path_factory) -> Workspace:
    """Return a workspace whose refresh failed twice, completed without the unit stages, then ran with them."""
    workspace = Workspace(spark, tmp_path_factory.mktemp("refreshed"))
    inputs = InputReader(spark, odd_folder)
    for injected_failure in (
        fail_after_commit("citation_matrix"),
        fail_before_commit("summary_by_title"),
    ):
        with injected_failure:
            refresh.refresh(workspace, inputs, with_units=False)
    with pytest.raises(MissingInputError, match="has not finished"):
        REPORTS["top_journals"](spark, workspace.root.path)
    assert refresh.refresh(workspace, inputs, with_units=False) == [
        "consolidate",
        "overview",
    ]
    assert not workspace.classification.exists()
    assert refresh.refresh(workspace, inputs) == UNIT_STAGES
    return workspace


@pytest.mark.parametrize(
    "name",
    [
        "browse_journals",
        "backfile_use",
        "unit_core_journals",
        "journal_table_audit",
        "journal_citing_authors",
    ],
)
def test_reports_can_read_from_refreshed_workspace(spark, refreshed, expected, name):
    assert_matches_sql(REPORTS[name](spark, refreshed.root.path), expected, name)


def test_workspace_reports_reuse_resolved_references(spark, refreshed):
    input_files = " ".join(
        REPORTS["top_subjects"](spark, refreshed.root.path).inputFiles()
    )
    assert "/citations_by_journal/" in input_files
    assert (
        "/cited_works/" not in input_files
        and "/referenced_works.parquet" not in input_files
    )


def test_year_window_prunes_refreshed_corpus_partitions(
    spark, refreshed, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    REPORTS["unit_trends"](spark, refreshed.root.path).explain()
    (scan,) = [
        line for line in capsys.readouterr().out.splitlines() if "/corpus/" in line
    ]
    assert re.search(r"PartitionFilters: \[[^]]*publication_year#\d+ >= 2016", scan)


def test_unit_document_contains_all_columns(refreshed, expected):
    document = load(refreshed.unit_pages)
    assert (document["window_start_year"], document["window_end_year"]) == (2016, 2025)
    unit_directory = run_reference_sql(expected, "unit_directory")
    assert len(unit_directory) == len(document["schools"]) + len(
        document["departments"]
    )
    sections = ("top_journals_cited", "top_cited_works", "top_publishers")
    rows_by_section = {
        name: run_reference_sql(expected, f"unit_{name}") for name in sections
    }
    for unit in unit_directory:
        page = document[unit["unit_kind"] + "s"][unit["unit"]]
        assert page["school_or_division"] == unit["school_or_division"]
        for name, rows in rows_by_section.items():
            assert page[name] == filter_and_sort_rows(
                rows, unit_kind=unit["unit_kind"], unit=unit["unit"]
            )


def test_overview_falls_back_to_unenriched_summary(
    spark, odd_folder, workspace, caplog
):
    corpus = Corpus(spark, odd_folder)
    workspace.summary.replace(corpus.summary)
    for generated_at in (day(400), day(401)):
        dashboards.build_overview(workspace, corpus, corpus.works, generated_at)
    document = load(workspace.overview)
    assert datetime.fromisoformat(document["generated_at"]) == day(401)
    assert document["top_publishers"] == document["top_subject_domains"] == []
    assert len(document["top_journals_cited"]) == 15
    assert "no by-title table" in caplog.text


def test_same_day_compares_utc_dates(frame, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    early, late = (
        frame("works", [work("W", retrieved_at=day(0).replace(hour=hour))])
        for hour in (0, 23)
    )
    assert documents.retrieval_timestamps(early, late).first().same_day


def test_overview_report_reuses_stored_issn_summary_unless_works_changed(
    spark, workspace, tmp_path
):
    data_dir = write_data_folder(
        tmp_path / "data",
        works=[work(f"W{n}", issn_l=str(n), source_name="Same") for n in (1, 2)],
    )

    def get_subscription_summary() -> list[tuple]:
        overview = REPORTS["build_overview_bundle"](
            spark, data_dir, workspace.root.path
        )
        return rows_of(
            overview.filter("section = 'subscription_summary'"), "name", "value"
        )

    REPORTS["aggregate_journal_counts"](spark, data_dir, workspace.root.path)
    assert get_subscription_summary() == [("1", 1), ("2", 1)]
    assert not workspace.summary_by_title.exists()
    write_input_file(data_dir, "works", [work("W3", issn_l="2")])
    assert get_subscription_summary() == [("1; 2", 3)]


@pytest.fixture
def idle_stages(monkeypatch):
    for stages in (refresh.OVERVIEW_STAGES, refresh.UNIT_STAGES):
        for name, stage in stages.items():
            monkeypatch.setitem(stages, name, stage._replace(work=lambda _: None))


def test_input_change_reruns_only_dependent_stages(
    spark, workspace, tmp_path, idle_stages
):
    data_dir = write_data_folder(tmp_path / "data")
    all_stages = refresh.refresh(workspace, InputReader(spark, data_dir))
    expected = {
        "title_overrides": ["titles", "consolidate", "overview", "unit_pages"],
        **dict.fromkeys(
            ["author_overrides", "org_chart", "school_patterns"], UNIT_STAGES
        ),
        **dict.fromkeys(
            ["publisher_aliases", "excluded_book_sources"], ["overview", "unit_pages"]
        ),
        **dict.fromkeys(["target_lists", "raw_works"], []),
        "work_pages": all_stages,
    }
    for table, stages in expected.items():
        write_input_file(data_dir, table, [])
        assert refresh.refresh(workspace, InputReader(spark, data_dir)) == stages, table
    assert len(refresh.ProgressLog(workspace).builds()) == 8


def test_interrupted_stage_reruns_even_if_input_change_is_reverted(
    spark, workspace, tmp_path, idle_stages
):
    data_dir = write_data_folder(tmp_path / "data")
    refresh.refresh(workspace, InputReader(spark, data_dir))
    overrides_file = write_input_file(data_dir, "author_overrides", [])
    with fail_after_commit("_refresh"):
        refresh.refresh(workspace, InputReader(spark, data_dir))
    overrides_file.unlink()
    assert refresh.refresh(workspace, InputReader(spark, data_dir)) == UNIT_STAGES


def test_cli_resumes_refresh_and_lists_outputs(odd_folder, refreshed, capsys):
    assert (
        main(["refresh", "--data", str(odd_folder), "--out", refreshed.root.path]) == 0
    )
    assert main(["status", "--out", refreshed.root.path]) == 0
    stdout = capsys.readouterr().out
    assert "up to date" in stdout
    assert refreshed.overview.file().parent.path in stdout

    assert main(["status", "--out", refreshed.root.path, "--superseded"]) == 0
    stdout = capsys.readouterr().out
    assert [
        version.folder.path in stdout for version in refreshed.summary.history()
    ] == [True, True, False]


def test_cli_saves_parameterized_report(spark, odd_folder, tmp_path):
    output_dir = tmp_path / "saved"
    assert (
        main(
            [
                "report",
                "top_funders",
                f"--data={odd_folder}",
                "--set=n=2",
                f"--save={output_dir}",
                "--format=json",
            ]
        )
        == 0
    )
    rows = [
        json.loads(line)
        for part in output_dir.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert (
        rows == filter_and_sort_rows(run_reference_sql(odd_folder, "top_funders"))[:2]
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nonsense"], "no report"),
        (["top_funders", "--save=."], "already exists"),
        (["top_funders", "--set=colour=red"], "no parameter colour"),
        (["live_explorer_report", "--set=rors=[]"], "at least one institution"),
        (["select_works_by_institution", "--set=rors=[]"], "at least one institution"),
        (["fiscal_year_report", "--set=start=2030-07-01"], "after it ends"),
    ],
)
def test_cli_prints_error_for_invalid_arguments(
    spark, odd_folder, capsys, arguments, message
):
    assert main(["report", *arguments, f"--data={odd_folder}"]) == 1
    assert message in capsys.readouterr().err


def test_cli_lists_all_reports(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(REPORTS)


def test_independent_steps_run_concurrently_and_none_start_after_failure(spark):
    barrier, completed = Barrier(2, timeout=30), []

    def fail() -> None:
        barrier.wait()
        raise OSError("disk full")

    steps = {
        "sound": barrier.wait,
        "failing": fail,
        "later": lambda: completed.append("later"),
    }
    with pytest.raises(OSError, match="disk full"):
        run_in_dependency_order(spark, steps, after={"later": ["sound", "failing"]})
    assert completed == []
