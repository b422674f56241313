"""Tests that new catalog and journal metadata files are ingested incrementally, without rescanning older files."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from citeshelf.jobs import loading, maintained
from citeshelf.jobs.workspace import Workspace
from citeshelf.sources import schemas
from citeshelf.sources.deliveries import InputFileTracker
from citeshelf.sources.inputs import InputReader, digest
from citeshelf.sources.tables import Table
from tests.building import day, write_input_file, work
from tests.comparing import rows_of
from tests.stopping import fail_after_commit


def make_deliveries(
    data_dir: Path, name: str, listing_table: Table
) -> InputFileTracker:
    inputs = InputReader(listing_table.location.spark, data_dir)
    tracker = InputFileTracker(
        inputs, name, listing_table, digest(inputs.fingerprints([name])[name])
    )
    tracker.take_stock()
    return tracker


@contextmanager
def unreadable(file: Path) -> Iterator[None]:
    """Temporarily corrupt a file so that reading it fails, preserving its size and timestamps."""
    content = file.read_bytes()
    timestamps = (file.stat().st_atime_ns, file.stat().st_mtime_ns)
    file.write_bytes(bytes(len(content)))
    os.utime(file, ns=timestamps)
    yield
    file.write_bytes(content)
    os.utime(file, ns=timestamps)


def make_cited_work(id: str, issn: str, retrieved_day: int) -> dict:
    return work(id, issn_l=issn, retrieved_at=day(retrieved_day))


def update_and_get_cited_issns(workspace: Workspace, data_dir: Path) -> dict[str, str]:
    maintained.update_cited_works(
        workspace,
        make_deliveries(data_dir, "referenced_works", workspace.catalog_files),
    )
    return dict(rows_of(workspace.cited_works.read(), "id", "issn_l"))


def test_rereads_older_catalog_files_only_for_conflicting_records(
    workspace, frame, tmp_path, watch
):
    workspace.corpus.replace(
        frame(
            schemas.CORPUS,
            [work("W", referenced_works=["same", "moved", "late", "never"])],
        )
    )
    first_file = write_input_file(
        tmp_path,
        "referenced_works",
        [make_cited_work("same", "a", 0), make_cited_work("moved", "a", 0)],
    )
    assert update_and_get_cited_issns(workspace, tmp_path) == {
        "same": "a",
        "moved": "a",
    }
    maintained.update_citation_counts(workspace)

    with unreadable(first_file):
        write_input_file(
            tmp_path,
            "referenced_works",
            [make_cited_work("late", "b", 2), make_cited_work("uncited", "b", 2)],
        )
        with fail_after_commit("cited_works"):
            update_and_get_cited_issns(workspace, tmp_path)
        write_input_file(
            tmp_path,
            "referenced_works",
            [make_cited_work("same", "a", 9), make_cited_work("late", "overtaken", 1)],
        )
        assert update_and_get_cited_issns(workspace, tmp_path) == {
            "same": "a",
            "moved": "a",
            "late": "b",
        }

    compared_ids = watch(loading.deltas, "revised_answers", "id")
    last_file = write_input_file(
        tmp_path,
        "referenced_works",
        [make_cited_work("same", "overtaken", 5), make_cited_work("moved", "c", 5)],
    )
    assert update_and_get_cited_issns(workspace, tmp_path) == {
        "same": "a",
        "moved": "c",
        "late": "b",
    }
    assert compared_ids == {"same", "moved"}

    last_file.unlink()
    assert update_and_get_cited_issns(workspace, tmp_path) == {
        "same": "a",
        "moved": "a",
        "late": "b",
    }


def test_reads_only_new_catalog_pages(workspace, tmp_path):
    (tmp_path / "cited_pages").mkdir()
    states = []
    for id in ("R1", "R2", "R3"):
        (tmp_path / "cited_pages" / f"{id}.json").write_text(
            json.dumps({"results": [{"id": id}]})
        )
        tracker = make_deliveries(tmp_path, "referenced_works", workspace.catalog_files)
        states.append(tracker.state)
    assert [rows_of(tracker.since(state), "id") for state in states] == [
        [("R2",), ("R3",)],
        [("R3",)],
        [],
    ]
    assert tracker.since("unknown") is None


def test_journal_metadata_appends_once_and_rebuilds_on_file_removal(
    workspace, frame, tmp_path
):
    table = workspace.journal_metadata

    def update_and_get_ids() -> list[str]:
        loading.update_journal_metadata(
            workspace, make_deliveries(tmp_path, "raw_sources", workspace.source_files)
        )
        return [id for (id,) in rows_of(table.read(), "id")]

    workspace.summary.replace(frame(schemas.JOURNAL, [("known", None), ("late", None)]))
    write_input_file(
        tmp_path,
        "raw_sources",
        [make_cited_work("S1", "known", 5), make_cited_work("S2", "wanted later", 5)],
    )
    assert update_and_get_ids() == ["S1"]

    workspace.summary.replace(
        frame(
            schemas.JOURNAL,
            [(issn, None) for issn in ("known", "late", "wanted later")],
        )
    )
    issns = {
        "S3": "known",
        "S4": "late",
        "S5": "wanted later",
        "S6": "unwanted",
        "S7": None,
    }
    new_file = write_input_file(
        tmp_path,
        "raw_sources",
        [make_cited_work(id, issn, 1) for id, issn in issns.items()],
    )
    with fail_after_commit("journal_metadata"):
        update_and_get_ids()
    assert update_and_get_ids() == ["S1", "S2", "S3", "S4", "S5"]
    assert [version.kind for version in table.history()] == ["full", "added", "added"]

    new_file.unlink()
    assert update_and_get_ids() == ["S1", "S2"]
