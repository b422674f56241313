"""Corrected lookup results, new work files and rule changes reprocess only the affected rows."""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from pathlib import Path

import pytest

from citeshelf.jobs import loading
from citeshelf.jobs.maintained import VIEWS, update_unit_citations
from citeshelf.jobs.refresh import apply_changes
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import affiliations, authors, citations, deltas, joins, units
from citeshelf.plans.corpus import Corpus
from citeshelf.settings import EXAMPLE_SETTINGS
from citeshelf.sources.inputs import InputReader
from tests.building import (
    CHART,
    make_authored_work,
    day,
    write_input_file,
    work,
    write_data_folder,
)
from tests.comparing import assert_matches_sql, in_order, rows_of
from tests.full_builds import write_full_build_inputs, expected_change_log
from tests.odd_tables import make_edge_case_tables
from tests.stopping import fail_after_commit


def apply_pending_changes(workspace: Workspace, data_dir: Path) -> list[tuple]:
    """Apply all pending changes and return citation counts by department and journal."""
    inputs = InputReader(workspace.root.spark, data_dir)
    apply_changes(workspace, inputs)
    update_unit_citations(workspace, inputs.settings.window())
    return rows_of(
        workspace.unit_citations.read().filter("unit_kind = 'department'"),
        "unit",
        "issn_l",
        "count",
    )


def test_reconciliation_emits_changes_for_updates_and_deletes(frame, workspace):
    table = workspace.cited_works
    ids = ["same", "moved", "emptied", "gone"]
    initial_df = frame("referenced_works", [work(id, issn_l="a") for id in ids])
    loading.resolve_ids(workspace, initial_df.select("id"), lambda: initial_df)
    new_issns = {"same": "a", "moved": "b", "emptied": None, "uncited": "c"}
    catalog_df = frame(
        "referenced_works",
        [work(id, issn_l=issn, retrieved_at=day(3)) for id, issn in new_issns.items()],
    )
    for _ in range(2):
        loading.reconcile_cited_works(workspace, catalog_df)

    assert rows_of(table.read_bucketed(), "id", "issn_l") == [
        ("emptied", None),
        ("moved", "b"),
        ("same", "a"),
    ]
    assert rows_of(table.read()) == rows_of(table.read_bucketed())
    assert (table.row_count(), table.retrieved_at()) == (3, day(3))
    expected = [
        ("emptied", "a", -1),
        ("emptied", None, 1),
        ("gone", "a", -1),
        ("moved", "a", -1),
        ("moved", "b", 1),
    ]
    assert rows_of(
        table.changes(table.increments_since(1)), "id", "issn_l", "sign"
    ) == in_order(expected)


@pytest.mark.parametrize("limit", ["MAX_PUSHED_KEYS", "MAX_BROADCAST_ROWS"])
def test_finds_references_when_ids_exceed_size_limit(frame, monkeypatch, limit):
    monkeypatch.setattr(joins, limit, 0)
    works_df = frame(
        "works",
        [work("W1", referenced_works=["a", None, "b", "a"]), work("W2"), work("a")],
    )
    references_df = deltas.explode_references_to(
        works_df, frame("id string", [("a",), ("c",)])
    )
    assert (
        references_df.select("id", "referenced_works", "sign").collect()
        == [("W1", ["a"], 1)] * 2
    )


def test_selecting_work_files_by_name_skips_other_files(spark, frame, tmp_path):
    # Deliberately corrupt this file so that reading it would fail.
    write_input_file(tmp_path, "works", []).write_text("not Parquet")
    write_input_file(tmp_path, "works", [work("W")]).rename(
        tmp_path / "works.parquet" / "new [100%].parquet"
    )
    inputs = InputReader(spark, tmp_path)
    new_files_df = (
        inputs.files("works").filter("file_name LIKE 'new%'").select("file_name")
    )
    assert rows_of(inputs.rows_in("works", new_files_df), "id") == [("W",)]


def test_changes_reprocess_only_affected_rows(workspace, tmp_path, watch):
    data_dir = write_data_folder(
        tmp_path / "data",
        org_chart=CHART,
        works=[
            make_authored_work(
                "W1",
                ("overridden", "Surgery"),
                referenced_works=["moved", "moved", "stays"],
            ),
            make_authored_work(
                "W2",
                ("oldest", "History"),
                publication_year=2016,
                referenced_works=["apart"],
            ),
            make_authored_work(
                "W3",
                ("newest", "Théâtre"),
                publication_year=2026,
                referenced_works=["moved"],
            ),
        ],
        referenced_works=[
            work(id, issn_l="a") for id in ("moved", "stays", "apart", "newly cited")
        ],
    )
    assert apply_pending_changes(workspace, data_dir) == [
        ("History", "a", 1),
        ("Surgery", "a", 3),
    ]

    lookup_ids = watch(deltas, "looked_up", "id")
    classified_ids = watch(affiliations, "classify_works", "id")
    assigned_ids = watch(authors, "assign_units", "author_id")
    write_input_file(
        data_dir, "referenced_works", [work("moved", issn_l="b", retrieved_at=day(1))]
    )
    write_input_file(data_dir, "author_overrides", [(" overridden\t", "Robotics")])
    write_input_file(
        data_dir,
        "works",
        [
            make_authored_work(
                "W4", ("added", "Surgery"), referenced_works=["newly cited", "moved"]
            )
        ],
    )
    common_rows = [
        ("Robotics", "a", 1),
        ("Robotics", "b", 2),
        ("Surgery", "a", 1),
        ("Surgery", "b", 1),
    ]
    assert apply_pending_changes(workspace, data_dir) == [
        ("History", "a", 1),
        *common_rows,
    ]
    assert (lookup_ids, classified_ids, assigned_ids) == (
        {"moved", "stays", "newly cited"},
        {"W4"},
        {"overridden", "added"},
    )

    exploded_ids = watch(citations, "references", "id")
    (data_dir / "settings.json").write_text(
        json.dumps(asdict(replace(EXAMPLE_SETTINGS, report_year=2026)))
    )
    assert apply_pending_changes(workspace, data_dir) == [
        *common_rows,
        ("Théâtre", "b", 1),
    ]
    assert exploded_ids == {"W2", "W3"}


def test_incremental_update_matches_full_build_after_mixed_changes_and_failure(
    spark, workspace, tmp_path
):
    tables = make_edge_case_tables(seed=5)
    catalog_rows = tables["referenced_works"]
    works = tables["works"]
    ids = sorted({row["id"] for row in catalog_rows})
    corrected_ids, deleted_ids, restored_ids, late_ids = (
        set(ids[start::5]) for start in range(4)
    )
    initial_rows = [row for row in catalog_rows if row["id"] not in late_ids]
    bad_values = {
        "issn_l": "0000-0000",
        "source_name": "A Mistake",
        "publication_year": None,
    }
    initial_tables = tables | {
        "works": works[::2],
        "referenced_works": [
            row | bad_values if row["id"] in corrected_ids else row
            for row in initial_rows
        ],
        "author_overrides": tables["author_overrides"][::2],
    }
    final_tables = tables | {
        "referenced_works": [
            row for row in catalog_rows if row["id"] not in deleted_ids
        ],
        "author_overrides": tables["author_overrides"][1::2],
    }
    data_dir = write_data_folder(tmp_path / "data", **initial_tables)

    def overwrite_input(name: str, rows: list) -> None:
        for file in (data_dir / f"{name}.parquet").iterdir():
            file.unlink()
        write_input_file(data_dir, name, rows)

    apply_pending_changes(workspace, data_dir)
    write_input_file(data_dir, "works", works[1::2])
    overwrite_input(
        "referenced_works",
        [row for row in catalog_rows if row["id"] not in deleted_ids | restored_ids],
    )
    with fail_after_commit("cited_works"):
        apply_changes(workspace, InputReader(spark, data_dir))
    for name in ("works", "referenced_works", "author_overrides"):
        overwrite_input(name, final_tables[name])
    apply_pending_changes(workspace, data_dir)

    initial_dir = write_full_build_inputs(tmp_path / "first", initial_tables)
    final_dir = write_full_build_inputs(tmp_path / "last", final_tables)
    for name, view in VIEWS.items():
        assert_matches_sql(view.read(workspace), final_dir, name)
    assert (
        rows_of(workspace.change_log.read())
        == in_order(expected_change_log(1, initial_dir, final_dir))
        != []
    )
    corpus = Corpus(spark, final_dir)
    expected_df = units.unit_citations(
        corpus.credits, corpus.works, corpus.catalog, hot={}, by=["issn_l"]
    )
    assert (
        rows_of(
            workspace.unit_citations.read().filter("NOT pending"), *expected_df.columns
        )
        == rows_of(expected_df)
        != []
    )
    assert (
        not workspace.corpus.manifest().changed
    ), "Putting the same works into other files changes no row."
