"""Tests for the journal tables and the jobs that write them, using hand-computed examples."""

from __future__ import annotations

import csv
import logging
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from citeshelf.jobs import journal_tables
from citeshelf.operators import journals, subscriptions
from citeshelf.plans.index import REPORTS
from citeshelf.sources import schemas
from citeshelf.sources.files import MissingInputError
from tests.brute_force import read_target_entries
from tests.building import day
from tests.comparing import assert_matches_sql, in_order, rows_of, run_reference_sql


def make_journal(issn, title, n_works=0, n_citations=0, **metadata):
    return {
        "issn_l": issn,
        "source_name": title,
        "works_total": n_works,
        "citations_total": n_citations,
    } | metadata


@pytest.fixture(scope="module")
def summary(frame):
    rows = [
        make_journal("3", "Alpha", 0, 1, publisher="Zed", source_type="repository"),
        make_journal(
            "1",
            "Alpha",
            1,
            2,
            publisher="Zed",
            source_type="journal",
            subject_field="Physics",
        ),
        make_journal("2", "Alpha", 0, 5, publisher="Acme", subject_field="Biology"),
        make_journal("4", "alpha", 3, 0, source_type="conference"),
        make_journal("5", None, 0, 4, publisher="100% Press"),
        make_journal(None, None, 1, 0),
        make_journal(None, "", 1, 0),
    ]
    return frame(schemas.SUMMARY, rows).drop("overridden")


@pytest.fixture(scope="module")
def by_title(summary):
    return journals.rank_titles(journals.consolidate_by_title(summary))


def test_consolidates_issns_by_exact_title(by_title):
    columns = [
        "source_name",
        "issn_ls",
        "publishers",
        "source_type",
        "subject_field",
        "n_issns_merged",
    ]
    assert rows_of(
        by_title,
        "rank",
        *columns,
        "works_total",
        "citations_total",
        "works_to_citations_ratio",
    ) == [
        (1, "alpha", "4", None, "conference", None, 1, 3, 0, None),
        (2, None, None, None, None, None, 0, 2, 0, None),
        (3, "Alpha", "1; 2; 3", "Zed; Acme", "journal", "Biology", 3, 1, 8, 0.12),
        (4, None, "5", "100% Press", None, None, 1, 0, 4, 0.0),
    ]


def test_rankings_exclude_conferences_and_use_issn_for_missing_titles(by_title):
    ranked_df = journals.top_journals(by_title.dropna(subset="issn_ls"))
    expected = [("cited", 1, "Alpha"), ("cited", 2, "5"), ("published", 1, "Alpha")]
    assert rows_of(ranked_df, "measure", "rank", "name") == expected


def test_search_matches_literally_within_a_single_column(by_title):
    matches_df = journals.search_journals(
        by_title, [" ALP ", "%", "a.pha", "alpha4", ""]
    )
    assert Counter(row.search_text for row in matches_df.collect()) == {
        "alp": 2,
        "%": 1,
        "": 4,
    }


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("column", journals.SORT_COLUMNS)
def test_browse_sorts_by_any_column_with_nulls_last(by_title, column, descending):
    def sort_key(row):
        return row[column].lower() if isinstance(row[column], str) else row[column]

    values = sorted(
        (sort_key(row) for row in by_title.collect() if row[column] is not None),
        reverse=descending,
    )
    page = sorted(
        journals.browse_journals(by_title, "", column, descending, limit=3).collect()
    )
    assert [sort_key(row) for row in page] == [*values, None, None, None][:3]
    assert {row.total_matches for row in page} == {4}


def test_browse_rejects_unknown_sort_column(by_title):
    with pytest.raises(ValueError, match="colour"):
        journals.browse_journals(by_title, sort_by="colour")


def test_merge_overwrites_existing_metadata_and_is_idempotent(
    workspace, frame, summary, caplog
):
    caplog.set_level(logging.INFO, "citeshelf")
    workspace.summary.replace(
        summary.filter("issn_l < '3'").withColumn("subject_area", F.lit("old"))
    )
    with pytest.raises(MissingInputError, match="journal_metadata"):
        journal_tables.merge_metadata(workspace)

    metadata = [
        {
            "id": "S1",
            "issn_l": "1",
            "publisher": "Later",
            "source_type": "journal",
            "retrieved_at": day(2),
        },
        {"id": "S3", "issn_l": "1", "publisher": "Larger id", "retrieved_at": day(1)},
        {
            "id": "S2",
            "issn_l": "1",
            "publisher": "First",
            "source_type": "",
            "retrieved_at": day(1),
        },
    ]
    workspace.journal_metadata.replace(frame(schemas.JOURNAL_METADATA, metadata))
    for _ in range(2):
        journal_tables.merge_metadata(workspace)
        merged_df = workspace.summary.read()
        assert merged_df.columns == summary.columns
        assert rows_of(merged_df, "issn_l", "publisher", "source_type") == [
            ("1", "First", None),
            ("2", None, None),
        ]
    assert "2 journals, 1 of them with a publisher" in caplog.text


def test_title_overrides_are_idempotent(workspace, frame, summary):
    workspace.summary.replace(summary.filter("issn_l > '3'"))
    overrides_df = frame(
        "title_overrides",
        [(" 5\r", "\tBeta "), ("5", "Gamma"), ("4", " "), ("9", "Unknown")],
    )
    for _ in range(2):
        journal_tables.apply_title_overrides(workspace, overrides_df)
        assert rows_of(workspace.summary.read(), "source_name", "overridden") == [
            ("Beta", True),
            ("alpha", False),
        ]


def test_consolidation_runs_without_metadata_and_logs_counts(
    workspace, summary, caplog
):
    caplog.set_level(logging.INFO, "citeshelf")
    workspace.summary.replace(summary.drop(*journals.DETAIL_COLUMNS))
    journal_tables.consolidate_titles(workspace)
    assert (
        rows_of(workspace.summary_by_title.read(), "publishers", "subject_field")
        == [(None, None)] * 4
    )
    assert len(workspace.summary.history()) == 1
    assert "2 row(s) have neither a title nor an ISSN" in caplog.text
    assert "4 titles; 1 of them" in caplog.text


def test_summary_by_title_part_files_are_sorted_by_rank(
    spark, sample_folder, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_count = REPORTS["consolidate_by_title"](spark, sample_folder, tmp_path).count()
    part_files = sorted(tmp_path.glob("summary_by_title/*/part-*.csv"))
    ranks = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            ranks += [int(row["rank"]) for row in csv.DictReader(csv_file)]
    assert len(part_files) > 1
    assert ranks == list(range(1, row_count + 1))


def test_aggregation_writes_all_count_tables_and_target_slices(
    spark, any_folder, workspace
):
    REPORTS["aggregate_journal_counts"](
        spark, any_folder, workspace.root.path, with_target_slices=True
    )
    assert_matches_sql(
        workspace.works_by_journal_year.read(), any_folder, "works_by_journal_year"
    )
    assert_matches_sql(workspace.citation_matrix.read(), any_folder, "citation_matrix")
    tables = [
        workspace.citation_matrix,
        workspace.citations_by_cited_year,
        workspace.citations_by_journal,
    ]
    assert (
        len({table.read().agg(F.sum("citations_total")).first() for table in tables})
        == 1
    )

    counts = {
        row["issn_l"]: row.values()
        for row in run_reference_sql(any_folder, "aggregate_journal_counts")
    }
    expected = in_order(
        {
            (name, *counts[issn])
            for name, issn, _ in read_target_entries(any_folder)
            if issn in counts
        }
    )
    assert rows_of(workspace.target_slices.read()) == expected
    assert rows_of(REPORTS["target_journal_slice"](spark, any_folder)) == expected


def test_cancellation_impact_matches_brute_force(spark, any_folder):
    issns_by_list = defaultdict(set)
    citations_by_unit = defaultdict(Counter)
    for name, issn, _ in read_target_entries(any_folder):
        issns_by_list[name].add(issn)
    for row in run_reference_sql(any_folder, "unit_citations"):
        if row["credit"] == "confident":
            citations_by_unit[row["unit_kind"], row["unit"]][row["issn_l"]] += 1
    expected = [
        (
            name,
            *unit,
            len(affected_counts),
            sum(affected_counts),
            sum(affected_counts) / counts.total(),
        )
        for name, issns in issns_by_list.items()
        for unit, counts in citations_by_unit.items()
        if (affected_counts := [counts[issn] for issn in issns if issn in counts])
    ]
    assert expected
    assert rows_of(REPORTS["cancellation_impact"](spark, any_folder)) == in_order(
        expected
    )


def test_breadth_estimates_approximate_exact_distinct_counts(spark, any_folder):
    edges_by_issn = defaultdict(list)
    for edge in run_reference_sql(any_folder, "citation_edges"):
        edges_by_issn[edge["issn_l"]].append(edge)
    result = REPORTS["approx_cited_breadth"](spark, any_folder).collect()
    assert dict(row[:2] for row in result) == {
        issn: len(edges) for issn, edges in edges_by_issn.items() if issn
    }
    for row in result:
        exact_counts = [
            len({edge[column] for edge in edges_by_issn[row.issn_l]})
            for column in ("cited_id", "work_id")
        ]
        assert [row.distinct_cited, row.distinct_citing] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_breadth_estimates_are_accurate_at_high_cardinality(spark):
    edges_df = spark.range(600_000).selectExpr(
        "'J' AS issn_l", "string(id % 7) AS cited_id", "string(id DIV 2) AS work_id"
    )
    (row,) = subscriptions.cited_breadth(edges_df).collect()
    assert [row.distinct_cited, row.distinct_citing] == pytest.approx(
        [7, 300_000], rel=0.03
    )
