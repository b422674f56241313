"""Tests that a refresh shuffles only changed rows and an initial build minimizes shuffles per row."""

from __future__ import annotations

import pytest

from citeshelf.jobs import loading, maintained
from citeshelf.operators import deltas, joins
from citeshelf.operators.org_chart import OrgChart
from citeshelf.sources import bucketed, keyed, schemas
from citeshelf.sources.inputs import InputReader
from tests.building import CHART, make_authored_work, day, work, write_data_folder
from tests.comparing import rows_of
from tests.costs import measured, make_wide_works


@pytest.fixture(autouse=True)
def nothing_broadcast_for_its_size(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_unchanged_rows_are_copied_without_shuffle(
    spark, frame, workspace, monkeypatch
):
    monkeypatch.setattr(keyed, "COPIED_ROWS_PER_TASK", 10, raising=False)
    rows, size_bytes = make_wide_works()
    workspace.works.replace(frame("works", rows[:180]))
    changes = deltas.with_sign(frame("works", rows[:5]), -1).union(
        deltas.with_sign(frame("works", rows[180:]))
    )
    with measured(spark) as cost:
        workspace.works.apply(changes)
    expected = sorted((row["id"], row["display_name"]) for row in rows[5:])
    assert rows_of(workspace.works.read(), "id", "display_name") == expected
    assert cost.bytes_shuffled < 0.2 * size_bytes


def test_frequently_updated_partition_is_compacted(frame, workspace, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PATCHES", 1)
    table = workspace.override_entries
    entries = [("A", unit) for unit in "abcd"]
    file_counts = []
    table.replace(frame("author_overrides", entries[:1]))
    for entry in entries[1:]:
        table.append(frame("author_overrides", [entry]))
        file_counts.append(len(table.read().inputFiles()))
    assert rows_of(table.read()) == entries and file_counts == [2, 1, 2]


def test_initial_citation_count_shuffles_each_reference_twice(spark, frame, workspace):
    ids = [f"R{i}" for i in range(300)]
    works = frame(schemas.CORPUS, [work("W", referenced_works=ids)])
    workspace.corpus.replace(works)
    loading.resolve_cited_works(
        workspace, works, frame("referenced_works", [work(id, issn_l=id) for id in ids])
    )
    with measured(spark) as cost:
        maintained.update_citation_counts(workspace)
    matrix = maintained.VIEWS["citation_matrix"].read(workspace)
    assert rows_of(matrix, "issn_l", "citations_total") == sorted((id, 1) for id in ids)
    assert cost.rows_shuffled < 2.5 * len(ids)


def test_bucket_count_scales_with_catalog_and_hot_key_is_fully_counted(
    frame, workspace, monkeypatch, salt_everything
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 2)
    citing_works = [
        work(f"W{i}", is_oa=i < 3, referenced_works=["classic", None, f"R{i}"])
        for i in range(40)
    ]
    versions = [work("classic", issn_l=f"j{i}", retrieved_at=day(i)) for i in range(19)]
    workspace.corpus.replace(frame(schemas.CORPUS, citing_works))
    catalog = frame("referenced_works", [*versions, work("R0", issn_l="k")])
    loading.resolve_cited_works(workspace, workspace.corpus.read(), catalog)
    maintained.update_citation_counts(workspace)
    matrix = maintained.VIEWS["citation_matrix"].read(workspace)
    assert rows_of(matrix, "issn_l", *schemas.CITATION_COUNTS.names) == [
        ("j18", 40, 3, 37),
        ("k", 1, 1, 0),
    ]
    assert workspace.cited_works.bucket_count() == 11


def test_new_work_does_not_shuffle_resolved_authorships_of_same_author(
    spark, frame, workspace, tmp_path
):
    inputs = InputReader(spark, write_data_folder(tmp_path / "data", org_chart=CHART))
    org = OrgChart(inputs["org_chart"], inputs["school_patterns"])
    workspace.corpus.replace(
        frame(
            schemas.CORPUS,
            [make_authored_work(f"W{i}", ("A", "Surgery")) for i in range(400)],
        )
    )
    maintained.update_override_entries(workspace, inputs["author_overrides"], "rules")
    maintained.update_authorships(workspace, org, [], "rules")
    workspace.corpus.append(
        frame(schemas.CORPUS, [make_authored_work("new", ("A", "no unit"))])
    )
    with measured(spark) as cost:
        maintained.update_authorships(workspace, org, [], "rules")
    changes = workspace.authorships.changes(workspace.authorships.increments_since(1))
    assert rows_of(changes, "work_id", "status", "sign") == [("new", "propagated", 1)]
    assert cost.rows_shuffled < 100


@pytest.mark.parametrize("limit", ["MAX_PUSHED_KEYS", "MAX_BROADCAST_ROWS"])
def test_key_filter_and_anti_join_return_exact_results(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, limit, 0)
    monkeypatch.setattr(joins, "MAX_BLOOM_BLOCKS", 1)
    df = spark.range(1000)
    keys = spark.range(0, 1000, 2)
    assert sorted(joins.filter_by_keys(df, keys).collect()) == keys.collect()
    assert (
        sorted(joins.union_tables(joins.anti_join_parts(df, keys)).collect())
        == spark.range(1, 1000, 2).collect()
    )
