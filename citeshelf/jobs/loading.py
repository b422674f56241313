"""Resumable loads of catalog data.

The stored rows act as the checkpoint: each run processes only keys that have no stored rows. When `portions` is greater
than one, the source is first split into that many batches, in one scan and without a shuffle. Each batch is then parsed
or joined and committed independently, so an interruption loses at most the batch in progress.

With `renew`, a load does a full refresh and its first batch overwrites the table. If it is interrupted, a regular
incremental load completes it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from citeshelf.functions.text import has_text
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import citations, deltas, records
from citeshelf.operators.joins import (
    hot_keys,
    lookup_join,
    prefilter_by_keys,
    reduce_by_key,
    filter_by_keys,
    shuffled,
)
from citeshelf.operators.versions import latest
from citeshelf.sources.deliveries import InputFileTracker
from citeshelf.sources.inputs import InputReader, digest
from citeshelf.sources.scratch import split_by_hash, materialize
from citeshelf.sources.tables import Table

log = logging.getLogger(__name__)

BATCH_BYTES = 256 << 30


def get_batch_count(
    inputs: InputReader, source: str, override: int | None = None
) -> int:
    """Return `override` if given, otherwise one batch per `BATCH_BYTES` of source files."""
    return (
        inputs.locate(source).size() // BATCH_BYTES + 1
        if override is None
        else override
    )


def _publish(table: Table, batches: Iterable[DataFrame], full_refresh: bool) -> None:
    for index, batch in enumerate(batches):
        write = (
            table.append_if_any
            if not full_refresh
            else table.append if index else table.replace
        )
        write(batch)


def ingest_pages(
    workspace: Workspace, pages: DataFrame, home_ids: Sequence[str], portions: int = 1
) -> None:
    """Append new pages to `page_rows`, with flattened works and quarantined records in separate partitions.

    Only home institution authorships are stored, so a change to `home_ids` triggers a full refresh.
    """
    table = workspace.page_rows
    table.origin = digest(sorted(set(home_ids)))
    full_refresh = not table.is_usable()
    if not full_refresh:
        loaded_ids = table.read().select("page_id").distinct()
        new_ids = materialize(
            pages.select("page_id").join(loaded_ids, "page_id", "left_anti")
        )
        pages = filter_by_keys(pages, new_ids)
    _publish(
        table,
        (
            records.page_rows(batch, home_ids)
            for batch in split_by_hash(pages, "page_id", portions)
        ),
        full_refresh,
    )
    log.info("Pages retrieved up to %s are loaded.", table.retrieved_at())


def resolve_cited_works(
    workspace: Workspace,
    works: DataFrame,
    referenced_works: DataFrame,
    renew: bool = False,
    portions: int = 1,
) -> None:
    """Store the journal and year of cited works missing from `cited_works`, or of all cited works if `renew` is set."""
    resolve_ids(
        workspace, citations.cited_ids(works), lambda: referenced_works, renew, portions
    )


def resolve_ids(
    workspace: Workspace,
    lookup_ids: DataFrame,
    load_catalog: Callable[[], DataFrame],
    renew: bool = False,
    portions: int = 1,
) -> None:
    """Like `resolve_cited_works`, for the given distinct ids. Skips `load_catalog` if all are already resolved."""
    table = workspace.cited_works
    full_refresh = renew or not table.exists()
    if not full_refresh:
        cited_ids = materialize(lookup_ids)
        lookup_ids = materialize(
            cited_ids.join(
                load_resolved_catalog(workspace, needed=cited_ids), "id", "left_anti"
            )
        )
        if lookup_ids.isEmpty():
            return
    referenced_works = load_catalog()
    source = (
        referenced_works
        if full_refresh
        else prefilter_by_keys(referenced_works, lookup_ids)
    )
    batches = zip(
        split_by_hash(lookup_ids, "id", portions), split_by_hash(source, "id", portions)
    )
    table.expected_rows = referenced_works.count()

    def resolve_batch(ids: DataFrame, rows: DataFrame) -> DataFrame:
        if not full_refresh:
            return ids.join(
                shuffled(latest(rows), table.expected_rows // portions), "id"
            )
        num_buckets = table.planned_buckets()
        latest_rows = reduce_by_key(
            rows, "id", latest, num_buckets, hot_keys(rows, "id")
        )
        return latest_rows.join(
            ids.repartition(num_buckets, "id").hint("shuffle_hash"), "id"
        )

    _publish(table, (resolve_batch(ids, rows) for ids, rows in batches), full_refresh)
    log.info("Cited works retrieved up to %s are stored.", table.retrieved_at())


def _sync_source_state(table: Table, source: InputFileTracker) -> str | None:
    """Tag future writes with the source's file state. Return the last write's state if it differs, otherwise None."""
    table.origin = source.state
    return next(
        (
            version.tag
            for version in table.current()[-1:]
            if version.tag != source.state
        ),
        None,
    )


def sync_cited_works(workspace: Workspace, catalog: InputFileTracker) -> None:
    """Reconcile the stored cited works with the catalog if its files have changed since they were resolved.

    If files were only added, just the new files are compared, and older files are queried only for conflicting ids.
    """
    previous_state = _sync_source_state(workspace.cited_works, catalog)
    if previous_state is None:
        return
    new_rows = catalog.since(previous_state)
    if new_rows is None:
        reconcile_cited_works(workspace, catalog.whole)
    else:
        conflicts = materialize(
            deltas.find_conflicting_catalog_rows(
                load_resolved_catalog(workspace, needed=new_rows.select("id")), new_rows
            )
        )
        reconcile_cited_works(
            workspace,
            new_rows if conflicts.isEmpty() else catalog.whole,
            only=conflicts,
        )


def reconcile_cited_works(
    workspace: Workspace, referenced_works: DataFrame, only: DataFrame | None = None
) -> None:
    """Update stored cited works whose journal, title or year changed in the catalog, and delete those missing from it.

    Compares the rows in `only` if given, otherwise all stored rows. If none differ, an empty version records the check.
    """
    table = workspace.cited_works
    stored, lookup_ids = (
        (table.read_bucketed(), None) if only is None else (only, only.select("id"))
    )
    table.revise(
        materialize(
            deltas.revised_answers(
                stored, citations.prepare_catalog(referenced_works, lookup_ids)
            )
        )
    )


def load_resolved_catalog(
    workspace: Workspace, needed: DataFrame | None = None
) -> DataFrame:
    """Read the resolved cited works as a bucketed catalog, so joins do not shuffle it.

    If `needed` is given, rows whose `id` is not in it may be filtered out.
    """
    resolved = workspace.cited_works.read_bucketed()
    return shuffled(
        resolved if needed is None else prefilter_by_keys(resolved, needed),
        workspace.cited_works.row_count(),
    )


def collect_journal_metadata(
    workspace: Workspace, raw_sources: DataFrame, renew: bool = False, portions: int = 1
) -> None:
    """Store source records for summary ISSNs that have no metadata yet, or for all summary ISSNs if `renew` is set."""
    table = workspace.journal_metadata
    lookup_issns = workspace.summary.read().select("issn_l").distinct()
    source = records.flatten_sources(raw_sources.filter(has_text("issn_l")))
    full_refresh = renew or not table.exists()
    if not full_refresh:
        lookup_issns = materialize(
            lookup_issns.join(
                table.read().select("issn_l").distinct(), "issn_l", "left_anti"
            )
        )
        source = prefilter_by_keys(source, lookup_issns)
    batches = zip(
        split_by_hash(source, "issn_l", portions),
        split_by_hash(lookup_issns, "issn_l", portions),
    )
    _publish(
        table,
        (lookup_join(rows, issns, "issn_l") for rows, issns in batches),
        full_refresh,
    )


def update_journal_metadata(
    workspace: Workspace, sources: InputFileTracker, portions: int = 1
) -> None:
    """Run `collect_journal_metadata`, accounting for source file changes since the last load.

    Records from new files are appended for journals that already have metadata. A deleted or modified file
    triggers a full refresh.
    """
    table, renew = workspace.journal_metadata, False
    if previous_state := _sync_source_state(table, sources):
        new_rows = sources.since(previous_state)
        renew = new_rows is None
        if not renew:
            new_metadata = materialize(
                records.flatten_sources(new_rows.filter(has_text("issn_l")))
            )
            existing_issns = (
                prefilter_by_keys(table.read(), new_metadata.select("issn_l"))
                .select("issn_l")
                .distinct()
            )
            table.append(lookup_join(new_metadata, existing_issns, "issn_l"))
    collect_journal_metadata(workspace, sources.whole, renew, portions)
