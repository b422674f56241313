"""Tests for resuming interrupted loads and merges. The malformed pages are synthetic."""

from __future__ import annotations

import pytest

from citeshelf.jobs import incremental, loading
from citeshelf.operators import changes, records
from citeshelf.plans.index import REPORTS
from citeshelf.sources import schemas
from tests.building import UNIVERSITY, day, make_page, work
from tests.comparing import rows_of
from tests.stopping import get_file_mtimes, fail_after_commit, fail_before_commit


def ingest(workspace, frame, pages):
    loading.ingest_pages(workspace, frame("work_pages", pages), [UNIVERSITY])


def test_ingestion_quarantines_malformed_pages_and_records_without_id(workspace, frame):
    _, payload, _ = make_page(0, {"id": "lost"}, {"id": "also lost"})
    mistyped_record = {
        "id": "W2",
        "publication_year": "soon",
        "publication_date": "2024-13-45",
        "authorships": [3, {}],
    }
    malformed_pages = [(2, payload[:-5], day(0)), (3, None, day(0))]
    ingest(
        workspace,
        frame,
        [
            make_page(1, {"id": ""}, mistyped_record, {"id": "W3"}),
            *malformed_pages,
            make_page(4),
        ],
    )
    page_rows = workspace.page_rows.read()
    assert rows_of(records.select_flat_works(page_rows), "page_id", "pos", "id") == [
        (1, 1, "W2"),
        (1, 2, "W3"),
    ]
    assert rows_of(records.select_quarantined(page_rows).drop("retrieved_at")) == [
        (1, 0, "record_without_id", '{"id":""}'),
        (2, None, "malformed_page", payload[:-5]),
        (3, None, "malformed_page", None),
    ]


def test_ingestion_resumes_without_duplicating_pages(workspace, frame, tmp_path):
    first_batch = [
        make_page(1, {"id": "W1"}, retrieved=1),
        make_page(2),
        (3, "<html>", day(0)),
    ]
    second_batch = [*first_batch, make_page(4, {"id": "W1"}, {"id": "W2"}, retrieved=5)]
    ingest(workspace, frame, first_batch)
    with fail_before_commit("page_rows"):
        ingest(workspace, frame, second_batch)
    assert workspace.page_rows.retrieved_at() == day(1)

    ingest(workspace, frame, second_batch)
    mtimes_before = get_file_mtimes(tmp_path)
    ingest(workspace, frame, second_batch)
    assert get_file_mtimes(tmp_path) == mtimes_before
    stored = records.select_flat_works(workspace.page_rows.read())
    assert rows_of(stored, "page_id", "id") == [(1, "W1"), (4, "W1"), (4, "W2")]
    assert workspace.page_rows.retrieved_at() == day(5)


def test_backfill_looks_up_only_missing_works(workspace, frame, tmp_path):
    def run_backfill(cited, catalog, **options):
        works = frame("works", [work("W", referenced_works=cited)])
        loading.resolve_cited_works(
            workspace, works, frame("referenced_works", catalog), **options
        )
        return rows_of(workspace.cited_works.read(), "id", "issn_l")

    catalog = [work("R1", issn_l="old"), work("R2", issn_l="old"), work("uncited")]
    assert run_backfill(["R1", "R1", None, "gone"], catalog) == [("R1", "old")]
    catalog += [
        work("R1", issn_l="new", retrieved_at=day(9)),
        work("R2", issn_l="new", retrieved_at=day(3)),
    ]
    assert run_backfill(["R1", "R2", "gone"], catalog) == [("R1", "old"), ("R2", "new")]

    mtimes_before = get_file_mtimes(tmp_path)
    run_backfill(["R1", "R2", "gone"], catalog)
    assert (get_file_mtimes(tmp_path), workspace.cited_works.retrieved_at()) == (
        mtimes_before,
        day(3),
    )
    assert run_backfill(["R1"], catalog, renew=True) == [("R1", "new")]


def test_metadata_collection_skips_processed_issns(workspace, frame):
    sources = frame(
        "raw_sources",
        [work(f"S{issn}", issn_l=issn) for issn in ("01", "01", "02", "03", None)],
    )
    for issns in (["01"], ["01", "02"], ["01", "02"]):
        workspace.summary.replace(
            frame(schemas.JOURNAL, [(issn, None) for issn in issns])
        )
        loading.collect_journal_metadata(workspace, sources, portions=1)
    assert rows_of(workspace.journal_metadata.read(), "id") == [
        ("S01",),
        ("S01",),
        ("S02",),
    ]
    assert len(workspace.journal_metadata.history()) == 2


def test_interrupted_reload_keeps_committed_batches(workspace, frame):
    ids = [f"R{i}" for i in range(20)]

    def run_backfill(issn, **options):
        catalog = frame("referenced_works", [work(id, issn_l=issn) for id in ids])
        loading.resolve_cited_works(
            workspace,
            frame("works", [work("W", referenced_works=ids)]),
            catalog,
            **options,
        )

    run_backfill("old")
    with fail_after_commit("cited_works"):
        run_backfill("before the stop", renew=True, portions=2)
    run_backfill("after the stop")
    stored = rows_of(workspace.cited_works.read(), "id", "issn_l")
    assert [id for id, _ in stored] == sorted(ids)
    assert {issn for _, issn in stored} == {"before the stop", "after the stop"}


def record(id, issn, cited, retrieved, institution=UNIVERSITY):
    return work(
        id,
        primary_location={"source": {"issn_l": issn}},
        authorships=[{"institutions": [{"id": institution}]}],
        referenced_works=cited,
        retrieved_at=day(retrieved),
    )


@pytest.mark.parametrize("stop_at", ["work_changes", "journal_totals", "works"])
def test_resumed_merge_applies_changes_exactly_once(
    workspace, frame, tmp_path, stop_at
):
    catalog = frame(
        "referenced_works",
        [work("R1", issn_l="cited before"), work("R2", issn_l="cited after")],
    )
    stored = [
        work("moves", issn_l="old home", referenced_works=["R1", "R1"]),
        work("stays", issn_l="same"),
    ]
    workspace.works.replace(frame("works", stored))
    incremental.update_journal_totals(workspace, catalog)

    def merge(batch):
        incremental.log_changed_works(
            workspace, frame("raw_works", batch), [UNIVERSITY]
        )
        incremental.update_journal_totals(workspace, catalog)
        incremental.upsert_works(workspace)

    first_batch = [
        record("moves", "new home", ["R2"], 1),
        record("stays", "tie", [], 0),
        record("alien", "x", [], 1, "I9"),
    ]
    second_batch = [
        *first_batch,
        record("moves", "newest home", ["R2"], 2),
        record("added", "same", ["R2", None], 1),
    ]
    with fail_before_commit(stop_at):
        merge(first_batch)
    assert rows_of(workspace.works.read(), "issn_l") == [("old home",), ("same",)]

    merge(second_batch)
    mtimes_before = get_file_mtimes(tmp_path)
    merge(second_batch)
    assert get_file_mtimes(tmp_path) == mtimes_before
    expected_works = [("added", "same"), ("moves", "newest home"), ("stays", "same")]
    assert rows_of(workspace.works.read(), "id", "issn_l") == expected_works
    expected_totals = [("cited after", 0, 2), ("newest home", 1, 0), ("same", 2, 0)]
    assert rows_of(workspace.journal_totals.read()) == expected_totals
    assert (
        rows_of(changes.journal_totals(workspace.works.read(), catalog))
        == expected_totals
    )
