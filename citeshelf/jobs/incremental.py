"""Incremental updates to the works and journal totals tables.

A refresh only appends its changes to the `work_changes` log. Each table then applies its pending log entries and
tags the new version with the last entry applied. Each change is therefore applied exactly once, even if a run is
interrupted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.jobs.maintained import lookup_stored_rows
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import changes, deltas
from citeshelf.operators.joins import union_tables
from citeshelf.operators.versions import deduplicate_wide_rows, latest
from citeshelf.sources.tables import Table, Version


def _change_tag(entry: Version) -> str:
    return f"changes{entry.number}"


def _get_unapplied_entries(workspace: Workspace, table: Table) -> list[Version]:
    """Return the change log entries after the last one applied to `table`."""
    entries = workspace.work_changes.history()
    applied_tags = table.tags()
    last_applied = max(
        (entry.number for entry in entries if _change_tag(entry) in applied_tags),
        default=0,
    )
    return [entry for entry in entries if entry.number > last_applied]


def initialize_works(workspace: Workspace, works: DataFrame) -> None:
    """Create the works table from the latest row of each work, unless it already exists."""
    if not workspace.works.exists():
        workspace.works.replace(
            deduplicate_wide_rows(works, "id", [F.desc("retrieved_at")]),
            expected_rows=works.count(),
        )


def current_works(workspace: Workspace) -> DataFrame:
    """Return the stored works with any pending change log entries merged on read."""
    stored = workspace.works.read()
    entries = _get_unapplied_entries(workspace, workspace.works)
    if not entries:
        return stored
    pending = workspace.work_changes.read(entries)
    return changes.apply_changes(
        stored, latest(pending) if len(entries) > 1 else pending
    )


def log_changed_works(
    workspace: Workspace, raw_works: DataFrame, home_ids: Sequence[str]
) -> None:
    """Append works that are new, or newer than their stored row, to the change log. Replaying a refresh is a no-op."""
    incoming = changes.extract_incoming_works(raw_works, home_ids)
    workspace.work_changes.append_if_any(
        changes.work_changes(current_works(workspace), incoming)
    )


def upsert_works(workspace: Workspace) -> DataFrame:
    """Upsert pending changes into the works table by rewriting the affected partitions, and return those changes."""
    entries = _get_unapplied_entries(workspace, workspace.works)
    if entries:
        pending = workspace.work_changes.read(entries)
        old_rows = lookup_stored_rows(workspace.works, pending)
        new_rows = latest(pending) if len(entries) > 1 else pending
        # Each logged row is newer than the row it replaces, so the signed deltas never cancel out.
        workspace.works.apply(
            union_tables([deltas.with_sign(old_rows, -1), deltas.with_sign(new_rows)]),
            _change_tag(entries[-1]),
        )
    return workspace.work_changes.read(entries)


def update_journal_totals(
    workspace: Workspace, referenced_works: DataFrame, rebuild: bool = False
) -> None:
    """Sync `journal_totals` with the current works, incrementally from the change log if the table exists.

    Changes are resolved against the current `referenced_works`. Use `rebuild` if that table has changed
    for references that were already counted.
    """
    totals = workspace.journal_totals
    if rebuild or not totals.exists():
        entries = workspace.work_changes.history()
        full_totals = changes.journal_totals(current_works(workspace), referenced_works)
        totals.replace(full_totals, _change_tag(entries[-1]) if entries else "rebuilt")
    elif entries := _get_unapplied_entries(workspace, totals):
        journal_deltas = changes.journal_total_changes(
            workspace.work_changes.read(entries), referenced_works
        )
        totals.replace(
            changes.add_totals(totals.read(), journal_deltas), _change_tag(entries[-1])
        )


def get_latest_journal_changes(workspace: Workspace) -> DataFrame:
    """Return the journals whose totals changed in the latest update.

    Reads only stored versions, so the result is still available after an interrupted run.
    """
    totals = workspace.journal_totals
    recent_versions = totals.history()[-2:]
    return changes.diff_journal_totals(
        totals.read(recent_versions[:1]), totals.read(recent_versions[-1:])
    )
