"""Tests that incremental refreshes match a full build, regardless of where they are interrupted."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

from pyspark.sql import functions as F

from citeshelf.cli import main
from citeshelf.jobs.maintained import VIEWS, read_logged_views, update_unit_citations
from citeshelf.jobs.refresh import apply_changes
from citeshelf.operators import affiliations, authors, citations, units
from citeshelf.plans.corpus import Corpus
from citeshelf.settings import EXAMPLE_SETTINGS
from citeshelf.sources.inputs import InputReader
from tests.building import (
    CHART,
    HOSPITAL,
    PATTERNS,
    UNIVERSITY,
    make_authored_work,
    day,
    write_input_file,
    make_page,
    work,
    write_data_folder,
)
from tests.comparing import assert_matches_sql, in_order, rows_of
from tests.full_builds import write_full_build_inputs, expected_change_log
from tests.odd_tables import make_edge_case_tables
from tests.stopping import get_file_mtimes, fail_after_commit, fail_before_commit


def record(
    id: str, author: str, text: str, institution: str = UNIVERSITY, **overrides: object
) -> dict:
    authorship = {
        "author": {"id": author},
        "raw_affiliation_strings": [text],
        "institutions": [{"id": institution}],
    }
    return {"id": id, "publication_year": 2020, "authorships": [authorship]} | overrides


def test_new_page_reprocesses_only_affected_partitions_works_and_authors(
    spark, workspace, tmp_path, watch, capsys
):
    data_dir = write_data_folder(
        tmp_path / "data",
        org_chart=CHART,
        school_patterns=PATTERNS,
        works=[
            make_authored_work(
                "W1",
                ("leaves", "Surgery"),
                issn_l="j",
                source_name="Alpha",
                referenced_works=["R1", "R2"],
            ),
            make_authored_work(
                "W2",
                ("leaves", "no unit"),
                issn_l="j",
                source_name="Beta",
                referenced_works=["R2"],
            ),
            make_authored_work("W3", ("joins", "no unit"), publication_year=2019),
            make_authored_work(
                "W4",
                ("apart", "History"),
                publication_year=1999,
                issn_l="k",
                referenced_works=["R1"],
            ),
        ],
        referenced_works=[work(f"R{n}", issn_l=f"cited{n}") for n in (1, 2, 3)],
    )
    apply_changes(workspace, InputReader(spark, data_dir))
    exploded_ids = watch(citations, "references", "id")
    classified_ids = watch(affiliations, "classify_works", "id")
    assigned_author_ids = watch(authors, "assign_units", "author_id")
    write_input_file(
        data_dir,
        "work_pages",
        [
            make_page(
                7, record("W1", "joins", "Robotics", referenced_works=["R2", "R3"])
            )
        ],
    )
    assert (
        main(["refresh", "--delta", f"--data={data_dir}", f"--out={workspace.root}"])
        == 0
    )

    assert exploded_ids == classified_ids == {"W1"} and assigned_author_ids == {
        "leaves",
        "joins",
    }
    latest_version_dir = workspace.corpus.history()[-1].folder
    assert [folder.name for folder in latest_version_dir.glob("rows/*=*")] == [
        "publication_year=2020"
    ]
    classification = "apply_department_classification"
    assert rows_of(workspace.change_log.read().drop("refresh_no")) == [
        (
            classification,
            "W1|0",
            "leaves|department|Surgery|medicine",
            "joins|department|Robotics|engineering",
        ),
        (
            classification,
            "W2|0",
            "leaves|propagated|Surgery|medicine",
            "leaves|needs_review||",
        ),
        (
            classification,
            "W3|0",
            "joins|needs_review||",
            "joins|propagated|Robotics|engineering",
        ),
        ("citation_matrix", "cited1|2020|2020", "|1|0|1", None),
        ("citation_matrix", "cited3|2020|2020", None, "|1|0|1"),
        ("unit_credits", "W1|department|Robotics", None, "confident"),
        ("unit_credits", "W1|department|Surgery", "confident", None),
        ("unit_credits", "W1|school|engineering", None, "confident"),
        ("unit_credits", "W1|school|medicine", "confident", None),
        ("unit_credits", "W2|department|Surgery", "confident", None),
        ("unit_credits", "W2|school|medicine", "confident", None),
        ("unit_credits", "W3|department|Robotics", None, "confident"),
        ("unit_credits", "W3|school|engineering", None, "confident"),
        ("works_by_journal_year", "j|2020", "Alpha|2|0|2", "Beta|1|0|1"),
    ]
    assert (
        main(["changes", "rows", f"--out={workspace.root}"]) == 0
        and "Beta|1|0|1" in capsys.readouterr().out
    )

    # This page arrives later but has the same timestamp as the previous one, so its lower page ID loses the tie-break.
    write_input_file(
        data_dir, "work_pages", [make_page(3, record("W1", "late", "History"))]
    )
    apply_changes(workspace, InputReader(spark, data_dir))
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        apply_changes(workspace, InputReader(spark, data_dir)) == []
        and get_file_mtimes(tmp_path) == mtimes_before
    )
    assert (
        len(workspace.authorships.history()) == 2
        and workspace.change_log.read().filter("refresh_no != 1").isEmpty()
    )


def test_resumed_refresh_matches_full_build_with_edge_case_pages_and_late_catalog_rows(
    spark, workspace, tmp_path
):
    tables = make_edge_case_tables(seed=3)
    pages = tables["work_pages"]
    late_ids = sorted({row["id"] for row in tables["referenced_works"]})[::3]
    early_rows, late_rows = (
        [
            row
            for row in tables["referenced_works"]
            if (row["id"] in late_ids) == is_late
        ]
        for is_late in (False, True)
    )
    initial_tables = tables | {"work_pages": [], "referenced_works": early_rows}
    data_dir = write_data_folder(tmp_path / "data", **initial_tables)
    apply_changes(workspace, InputReader(spark, data_dir))
    update_unit_citations(workspace, EXAMPLE_SETTINGS.window())
    injected_failures = [
        fail_before_commit("credits"),
        fail_after_commit("authorships"),
    ]
    write_input_file(data_dir, "referenced_works", late_rows)
    for batch, injected_failure in zip((pages[::2], pages[1::2]), injected_failures):
        write_input_file(data_dir, "work_pages", batch)
        with injected_failure:
            apply_changes(workspace, InputReader(spark, data_dir))
    initial_dir = write_full_build_inputs(tmp_path / "first", initial_tables)
    final_dir = write_full_build_inputs(tmp_path / "last", tables)
    for name, view_df in read_logged_views(workspace).items():
        assert_matches_sql(view_df, initial_dir, name)

    apply_changes(workspace, InputReader(spark, data_dir))
    for name, view in VIEWS.items():
        assert_matches_sql(view.read(workspace), final_dir, name)
        assert [
            version.kind for version in getattr(workspace, view.table).history()
        ].count("full") == 1
    assert (
        rows_of(workspace.change_log.read())
        == in_order(expected_change_log(1, initial_dir, final_dir))
        != []
    )

    update_unit_citations(workspace, EXAMPLE_SETTINGS.window())
    corpus = Corpus(spark, final_dir)
    citations_table = workspace.unit_citations
    recomputed = units.unit_citations(
        corpus.credits, corpus.works, corpus.catalog, hot={}, by=["issn_l"]
    )
    assert (
        rows_of(citations_table.read().filter("NOT pending"), *recomputed.columns)
        == rows_of(recomputed)
        != []
    )
    assert [version.kind for version in citations_table.history()] == ["full", "added"]


def test_new_home_ids_rules_and_catalog_rows_apply_to_existing_data(
    spark, workspace, tmp_path
):
    data_dir = write_data_folder(
        tmp_path / "data",
        org_chart=CHART,
        work_pages=[
            make_page(
                1,
                record(
                    "W1", "A", "Surgery", institution=HOSPITAL, referenced_works=["R"]
                ),
            )
        ],
        referenced_works=[work("R", issn_l="old")],
    )

    def refresh_and_get_changes() -> list[tuple]:
        apply_changes(workspace, InputReader(spark, data_dir))
        latest_changes = workspace.change_log.read(workspace.change_log.history()[-1:])
        return rows_of(
            latest_changes.filter(F.col("table_name") != "unit_credits"),
            "row_key",
            "values_after",
        )

    assert refresh_and_get_changes() == []
    (data_dir / "settings.json").write_text(
        json.dumps(asdict(replace(EXAMPLE_SETTINGS, home_ids=[HOSPITAL])))
    )
    assert refresh_and_get_changes() == [("W1|0", "A|department|Surgery|medicine")]
    write_input_file(data_dir, "author_overrides", [("A", "law")])
    write_input_file(
        data_dir, "referenced_works", [work("R", issn_l="new", retrieved_at=day(1))]
    )
    citation_changes = [("new|2020|2020", "|1|0|1"), ("old|2020|2020", None)]
    assert refresh_and_get_changes() == [("W1|0", "A|override||law"), *citation_changes]
