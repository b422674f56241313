"""Tests for keyed and bucketed tables: contents, data rewritten per update and data scanned per lookup."""

from __future__ import annotations

import os
import random
import re
import shutil

import pytest
from pyspark.sql import DataFrame

from citeshelf.jobs import loading
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import citations, deltas
from citeshelf.sources import formats, keyed, schemas
from citeshelf.sources.files import Location
from citeshelf.sources.inputs import InputReader
from citeshelf.sources.keyed import KeyedTable
from citeshelf.sources.scratch import materialized
from citeshelf.streaming.tables import LiveTables
from tests.building import work
from tests.comparing import in_order, rows_of
from tests.stopping import fail_before_commit

SCHEMA = schemas.record(
    name=schemas.TEXT, n=schemas.INT, year=schemas.INT, value=schemas.INT
)


@pytest.fixture
def awkward_folder(tmp_path) -> str:
    return str(tmp_path / "it's [100%] {odd}")


@pytest.fixture
def table(spark, awkward_folder) -> KeyedTable:
    return KeyedTable(
        Location(spark, awkward_folder) / "table",
        SCHEMA,
        "name",
        ["name", "n"],
        partition_by=["year"],
    )


def get_physical_plan(df: DataFrame):
    return df._jdf.queryExecution().executedPlan()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows its first scan reads from Parquet, before Spark filters them."""
    df.collect()
    return (
        get_physical_plan(df)
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_all_versions_remain_readable_after_random_changes(frame, table):
    rng, snapshots = random.Random(0), []
    for size in (12, 12, 0, 5):
        keys = rng.sample(
            [(name, n) for name in ("a", "b", "", None) for n in (1, 2, 3, None)], size
        )
        snapshots.append(
            [
                (*key, rng.choice([None, -1, 2020]), rng.choice([None, 1]))
                for key in keys
            ]
        )
    table.replace(frame(SCHEMA, snapshots[0]))
    for snapshot in snapshots[1:]:
        table.apply(deltas.difference(table.read(), frame(SCHEMA, snapshot)))
    assert [rows_of(table.as_of(version).read()) for version in (1, 2, 3, 4)] == list(
        map(in_order, snapshots)
    )
    assert table.row_count() == 5

    net_changes_df = deltas.net_changes(
        table.changes(table.increments_since(1)), SCHEMA.names
    )
    assert rows_of(net_changes_df) == rows_of(
        deltas.difference(table.as_of(1).read(), table.read())
    )
    assert table.increments_since(0) is None and table.increments_since(4) == []


def test_update_rewrites_only_affected_partitions_and_marks_old_files_unused(
    frame, table
):
    rows = [(name, 0, 2020 + i, 0) for i, name in enumerate("abcd")]
    table.replace(frame(SCHEMA, rows))
    changes_df = deltas.difference(
        frame(SCHEMA, rows[:1]), frame(SCHEMA, [("a", 0, 2021, 9)])
    )
    with fail_before_commit("table"):
        table.apply(changes_df)
    assert rows_of(table.read()) == rows

    old_version = table.history()[0].folder.name
    new_version = table.apply(changes_df).folder.name
    version_by_partition = {
        name.partition("/")[0]: version
        for name, version in table.manifest().partitions.items()
    }
    assert version_by_partition == {
        "year=2021": new_version,
        "year=2022": old_version,
        "year=2023": old_version,
    }
    assert len(table.unused()) == 3
    for directory in table.unused():
        shutil.rmtree(directory.path.removeprefix("file:"))
    assert rows_of(table.read()) == [("a", 0, 2021, 9), *rows[1:]]


def test_bucket_count_grows_with_table_size(frame, table, monkeypatch):
    monkeypatch.setattr(keyed, "ROOT_PER_BUCKET", 0.16)
    rows = [(str(number), 0, number % 2, 0) for number in range(40)]
    table.replace(frame(SCHEMA, rows[:4]))
    table.append(frame(SCHEMA, rows[4:]))
    assert [table.manifest(version).buckets for version in table.history()] == [1, 5]
    assert rows_of(table.read()) == sorted(rows) and rows_of(
        table.around(frame("name string", [("3",)]))
    ) == [rows[3]]


def test_micro_batch_scan_scales_with_id_count_not_catalog_size(
    spark, tmp_path, configure, monkeypatch
):
    catalog_df = spark.range(400_000).selectExpr(
        "concat('R', id) AS id", "timestamp_seconds(0) AS retrieved_at"
    )
    catalog_df.write.parquet(str(tmp_path / "referenced_works.parquet"))
    live_tables = LiveTables(
        InputReader(spark, tmp_path), Location(spark, str(tmp_path / "out"))
    )

    def look_up_ids(n_ids: int, prefix: str = "R") -> DataFrame:
        ids_df = spark.range(n_ids).selectExpr(f"concat('{prefix}', id * 1009) AS id")
        return live_tables.catalog.rows_for(ids_df, live_tables.inputs)

    assert look_up_ids(40).count() == 40
    configure("spark.sql.adaptive.enabled", False)
    for n_ids in (2, 40):
        assert (
            n_ids
            <= count_scanned_rows(look_up_ids(n_ids))
            <= 2 * n_ids * formats.ROWS_PER_PAGE
        )
    assert (
        count_scanned_rows(look_up_ids(40, prefix="R1x")) <= 2 * formats.ROWS_PER_PAGE
    )

    monkeypatch.setattr(keyed, "MAX_LISTED_ZONES", 0)
    assert look_up_ids(2).count() == 2 >= len(look_up_ids(2).inputFiles())


@pytest.mark.parametrize("hot", [{}, {"R1": 4}], ids=["even", "with a classic"])
def test_join_does_not_shuffle_bucketed_catalog(
    spark, frame, awkward_folder, configure, hot
):
    workspace = Workspace(spark, awkward_folder)
    ids = [f"R{number}" for number in range(50)]
    catalog_df = frame("referenced_works", [work(id, issn_l=f"of {id}") for id in ids])
    for cited_ids, n_partitions in ((ids[:20], 5), (ids, 3)):
        configure("spark.sql.shuffle.partitions", n_partitions)
        works_df = frame("works", [work("W", referenced_works=cited_ids)])
        loading.resolve_cited_works(workspace, works_df, catalog_df)

    edges_df = citations.resolve_references(
        works_df, loading.load_resolved_catalog(workspace), hot=hot
    )
    assert rows_of(edges_df, "cited_id", "issn_l") == sorted(
        (id, f"of {id}") for id in ids
    )
    plan = get_physical_plan(edges_df).toString()
    assert (
        "SelectedBucketsCount: 5 out of 5" in plan
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert re.search(
        r"Exchange hashpartitioning(.*\n){1,5}.*explode\(referenced_works", plan
    )
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("citeshelf")
    ]


def test_update_rewrites_only_affected_buckets_and_marks_old_files_unused(
    spark, frame, awkward_folder
):
    workspace = Workspace(spark, awkward_folder)
    issn_by_id = {f"R{number}": "first" for number in range(60)}
    table, snapshots = workspace.cited_works, {}

    def build_catalog() -> DataFrame:
        return frame(
            "referenced_works",
            [work(id, issn_l=issn) for id, issn in issn_by_id.items()],
        )

    def apply_changes(updates: dict[str, str], *deleted_ids: str) -> None:
        issn_by_id.update(updates)
        for id in deleted_ids:
            del issn_by_id[id]
        loading.reconcile_cited_works(workspace, build_catalog())
        snapshots[table.latest_number()] = sorted(issn_by_id.items())

    table.replace(build_catalog().filter("id < 'R3'"))
    table.append(build_catalog().filter("id >= 'R3'"))
    with fail_before_commit("cited_works"):
        apply_changes({"R1": "lost"})
    apply_changes({"R1": "second"})
    assert len(table.history()[-1].folder.glob("part-*")) == 1
    apply_changes({"R1": "third", "R40": "third"}, "R2")
    assert {
        version: rows_of(table.as_of(version).read(), "id", "issn_l")
        for version in snapshots
    } == snapshots
    assert table.row_count() == 59

    stale_files = [file for file in table.unused() if file.name.startswith("part-")]
    for file in stale_files:
        os.remove(file.path.removeprefix("file:"))
    joined_df = (
        build_catalog()
        .select("id")
        .join(loading.load_resolved_catalog(workspace), "id")
    )
    assert stale_files and rows_of(joined_df, "id", "issn_l") == sorted(
        issn_by_id.items()
    )
    assert (
        get_physical_plan(joined_df).toString().count("Exchange hashpartitioning") == 1
    )
    assert len(table.read().inputFiles()) == sum(
        len(version.folder.glob("part-*")) for version in table.current()
    )

    apply_changes(dict.fromkeys(issn_by_id, "last"))
    assert (len(table.current()), table.row_count()) == (1, 59)
    assert rows_of(table.read_bucketed(), "id", "issn_l") == sorted(issn_by_id.items())


def test_materialized_deletes_temp_files_on_exit(spark):
    with materialized(spark.range(3)) as temp_df:
        file = Location(spark, temp_df.inputFiles()[0])
        assert temp_df.count() == 3 and file.exists()
    assert not file.exists()
