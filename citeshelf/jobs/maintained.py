"""Incrementally maintained tables, whose refresh cost scales with the size of the change.

    corpus              depends on the page rows and the work file listing
    cited works         depend on the corpus and the catalog file listing
    publication counts  depend on the corpus
    citation counts     depend on the corpus and the cited works
    authorships         depend on the corpus and the override entries
    credits             depend on the authorships
    unit citations      depend on the corpus, the credits and the cited works

Each version's tag records the last processed version of every upstream table, plus a `basis` that identifies all other
inputs. An update therefore applies exactly the unprocessed changes, regardless of where an earlier run stopped. If the
basis changes, the table is fully recomputed but publishes only the rows that differ, so downstream tables can still
update incrementally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.jobs import loading
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import affiliations, authors, citations, deltas, records
from citeshelf.operators.affiliations import with_units_as_text
from citeshelf.operators.changes import merge_page_works
from citeshelf.operators.citations import CITATION_COUNTS, WORK_COUNTS
from citeshelf.operators.joins import (
    filter_by_keys,
    split_by_keys,
    union_tables,
    union_with_source,
    anti_join_parts,
)
from citeshelf.operators.org_chart import OrgChart
from citeshelf.operators.units import UNIT_KEY
from citeshelf.settings import SchoolFallback, YearRange
from citeshelf.sources.deliveries import InputFileTracker
from citeshelf.sources.formats import CODEC
from citeshelf.sources.inputs import digest
from citeshelf.sources.keyed import KeyedTable
from citeshelf.sources.scratch import materialize
from citeshelf.sources.tables import DEFAULT_TAG, Table, Version

Transform = Callable[[DataFrame], DataFrame]

# Default basis for a table that depends only on its upstream tables.
_NO_BASIS = "after"


class View(NamedTuple):
    """A report over a maintained `table`: its `key` and `values` columns, and the `shows` transform applied on read."""

    table: str
    key: Sequence[str]
    values: Sequence[str]
    shows: Transform = lambda rows: rows

    def read(self, workspace: Workspace, version: float = math.inf) -> DataFrame:
        return self.shows(getattr(workspace, self.table).as_of(version).read()).select(
            *self.key, *self.values
        )


def _filter_totals(rows: DataFrame) -> DataFrame:
    return rows.filter("is_total")


_PUBLISHED = ["publication_year"]
_CITED = ["citing_year", "cited_year"]
_ASSIGNMENT_COLUMNS = ["author_id", "status", "departments", "schools"]

VIEWS = {
    "works_by_journal_year": View(
        "publication_counts",
        ["issn_l", *_PUBLISHED],
        ["source_name", *WORK_COUNTS],
        _filter_totals,
    ),
    "citation_matrix": View(
        "citation_counts",
        ["issn_l", *_CITED],
        ["source_name", *CITATION_COUNTS],
        _filter_totals,
    ),
    "apply_department_classification": View(
        "authorships", ["work_id", "pos"], _ASSIGNMENT_COLUMNS, with_units_as_text
    ),
    "unit_credits": View("credits", ["work_id", *UNIT_KEY], ["credit"]),
}


def _get_pending_increments(
    table: KeyedTable, sources: Sequence[Table], basis: str = _NO_BASIS
) -> list[list[Version]] | None:
    """Return the unprocessed increments of each source, or None if the table needs a full recompute."""
    for version in table.history()[-1:]:
        stored_basis, *version_numbers = version.tag.split(".")
        pending = [
            source.increments_since(int(number))
            for source, number in zip(sources, version_numbers)
        ]
        if stored_basis == basis and None not in pending:
            return pending
    return None


def _update_incrementally(
    table: KeyedTable,
    sources: Sequence[Table],
    compute_full: Callable[[], DataFrame],
    compute_changes: Callable[..., DataFrame],
    estimate_row_count: Callable[[], int],
    basis: str = _NO_BASIS,
) -> None:
    """Update the table by passing each source's changes to `compute_changes`, falling back to `compute_full`."""
    pending = _get_pending_increments(table, sources, basis)
    tag = _version_tag(basis, sources)
    if pending is None:
        _reconcile(table, compute_full(), tag, estimate_row_count)
    elif any(pending):
        table.apply(
            compute_changes(
                *[
                    source.changes(increments)
                    for source, increments in zip(sources, pending)
                ]
            ),
            tag,
        )


def _reconcile(
    table: KeyedTable, rows: DataFrame, tag: str, estimate_row_count: Callable[[], int]
) -> None:
    """Set the table's contents to `rows`. If the table already exists, publish only the difference."""
    if table.exists():
        table.apply(deltas.difference(table.read(), rows), tag)
    else:
        table.replace(rows, tag, estimate_row_count())


def _version_tag(prefix: str, tables: Sequence[Table]) -> str:
    return ".".join([prefix, *(str(table.latest_number()) for table in tables)])


def _materialize_rows(rows: DataFrame) -> DataFrame:
    return materialize(rows, CODEC)


def lookup_stored_rows(table: KeyedTable, rows: DataFrame) -> DataFrame:
    """Return the stored rows whose key appears in `rows`. Note that `rows` is evaluated several times."""
    keys = rows.select(table.key)
    if keys.isEmpty():
        return table.read([])
    return _materialize_rows(filter_by_keys(table.around(keys), keys))


def _diff_rows(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Compute `deltas.difference` without shuffling rows that have a new key. Rows in `after` must be distinct."""
    matched_rows, new_rows = split_by_keys(
        after.select(*before.columns), before.select(*key_columns)
    )
    return union_tables(
        [deltas.difference(before, matched_rows), deltas.with_sign(new_rows)]
    )


def _compute_count_deltas(
    table: KeyedTable,
    counts: DataFrame,
    aggregate: Transform,
    group_columns: Sequence[str],
) -> DataFrame:
    """Return the changes from adding `counts` to a count table. `aggregate` combines the stored and incoming rows.

    It must sum within the table's key and `group_columns`. Only groups that receive a count are re-aggregated and
    compared, because even a few works cite most journals, but only a few years of each.
    """
    counts = _materialize_rows(counts)
    before = _materialize_rows(
        split_by_keys(table.around(counts), counts.select(table.key, *group_columns))[0]
    )
    return _diff_rows(
        before, aggregate(union_tables([before, counts])), [table.key, *group_columns]
    )


def _compute_citation_deltas(
    workspace: Workspace,
    table: KeyedTable,
    reference_deltas: DataFrame,
    catalog_changes: DataFrame,
    count_references_to: Transform,
    count_columns: Sequence[str],
) -> DataFrame:
    """Return the citation counts added by `reference_deltas` and those reassigned by `catalog_changes`.

    When an id is first resolved, its counts move out of the pending rows. When its catalog record is updated or
    deleted, they move out of its previous journal. Those previous counts are the current result of
    `count_references_to` minus the changes since the last update.
    """
    newly_resolved = lookup_stored_rows(
        table, catalog_changes.select(deltas.placeholder_key())
    ).filter("pending")
    additions = [
        deltas.restore_cited_ids(newly_resolved).select(*reference_deltas.columns)
    ]
    retractions = [newly_resolved]
    if not catalog_changes.filter("sign < 0").isEmpty():
        reference_deltas = _materialize_rows(reference_deltas)
        previous_records = _materialize_rows(
            deltas.net_changes(catalog_changes, deltas.CATALOG_LOOKUP_COLUMNS).filter(
                "sign < 0"
            )
        )
        previous_counts = _materialize_rows(
            union_tables(
                [
                    count_references_to(previous_records.select("id")),
                    deltas.negate_counts(reference_deltas, count_columns),
                ]
            )
        )
        additions.append(previous_counts.join(previous_records, "id", "left_semi"))
        retractions.append(
            deltas.looked_up(previous_counts, previous_records).filter("NOT pending")
        )
    reference_deltas = _materialize_rows(union_tables([reference_deltas, *additions]))
    enriched = deltas.looked_up(
        reference_deltas,
        loading.load_resolved_catalog(workspace, needed=reference_deltas.select("id")),
    )
    return union_tables(
        [enriched, deltas.negate_counts(union_tables(retractions), count_columns)]
    )


def update_corpus(workspace: Workspace, works: InputFileTracker) -> None:
    """Upsert the latest row per id from the loaded pages and `works`, reading only new work files."""
    pages = workspace.page_rows

    def compute_full() -> DataFrame:
        return merge_page_works(works.whole, records.select_flat_works(pages.read()))

    def compute_changes(page_rows: DataFrame, files: DataFrame) -> DataFrame:
        incoming = union_tables(
            [works.rows_in(files), records.select_flat_works(page_rows)]
        )
        before = lookup_stored_rows(workspace.corpus, incoming)
        return _diff_rows(before, merge_page_works(before, incoming), ["id"])

    _update_incrementally(
        workspace.corpus,
        [pages, works.listing],
        compute_full,
        compute_changes,
        lambda: works.whole.count() + pages.row_count(),
    )


def update_publication_counts(workspace: Workspace) -> None:
    """Update the work counts per journal and year."""
    table = workspace.publication_counts
    corpus = workspace.corpus

    def aggregate(counts: DataFrame) -> DataFrame:
        return deltas.sum_with_totals(counts, _PUBLISHED, WORK_COUNTS)

    def compute_full() -> DataFrame:
        counts = citations.filter_with_issn(
            deltas.publication_counts(deltas.with_sign(corpus.read()))
        )
        return aggregate(table.zoned(counts, _PUBLISHED, corpus.row_count()))

    def compute_changes(work_changes: DataFrame) -> DataFrame:
        count_deltas = deltas.publication_counts(work_changes)
        return _compute_count_deltas(
            table,
            deltas.sum_by_title(count_deltas, _PUBLISHED, WORK_COUNTS),
            aggregate,
            _PUBLISHED,
        )

    _update_incrementally(
        table, [corpus], compute_full, compute_changes, corpus.row_count
    )


def update_cited_works(
    workspace: Workspace, catalog: InputFileTracker, num_batches: int = 1
) -> None:
    """Maintain the catalog record of every cited id found in the catalog.

    Looks up the references of works that have not been counted yet. If the catalog has changed since the last count,
    revised and pending ids are looked up too. Earlier files do not contain the pending ids, so only new files are
    searched for them.
    """
    counts = workspace.citation_counts
    corpus = workspace.corpus
    cited_works = workspace.cited_works
    loading.sync_cited_works(workspace, catalog)
    pending_increments = _get_pending_increments(counts, [corpus, cited_works])
    if pending_increments is None:
        loading.resolve_cited_works(
            workspace, corpus.read(), catalog.whole, portions=num_batches
        )
        return

    corpus_increments, catalog_increments = pending_increments
    ids = citations.cited_ids(corpus.changes(corpus_increments).filter("sign > 0"))
    state_by_version = {
        version.number: version.tag for version in cited_works.history()
    }
    last_counted_state = state_by_version.get(
        cited_works.latest_number() - len(catalog_increments), DEFAULT_TAG
    )
    if {last_counted_state, *(version.tag for version in catalog_increments)} != {
        catalog.state
    }:
        to_resolve = [ids, cited_works.changes(catalog_increments).filter("sign < 0")]
        new_records = catalog.since(last_counted_state)
        if new_records is None:
            to_resolve.append(deltas.restore_cited_ids(counts.read().filter("pending")))
        else:
            pending_rows = deltas.restore_cited_ids(
                lookup_stored_rows(
                    counts, new_records.select(deltas.placeholder_key())
                ).filter("pending")
            )
            loading.resolve_ids(
                workspace, pending_rows.select("id").distinct(), lambda: new_records
            )
        ids = union_tables(rows.select("id") for rows in to_resolve).distinct()
    loading.resolve_ids(workspace, ids, lambda: catalog.whole, portions=num_batches)


def update_citation_counts(workspace: Workspace) -> None:
    """Update the citation matrix, exploding references only for changed works and looking up only changed entries."""
    table = workspace.citation_counts
    corpus = workspace.corpus
    grain = [*_CITED, "pending"]

    def aggregate(counts: DataFrame) -> DataFrame:
        return deltas.sum_with_totals(counts, grain, CITATION_COUNTS).filter(
            "NOT (pending AND is_total)"
        )

    def compute_full() -> DataFrame:
        num_partitions = workspace.cited_works.bucket_count()
        # A sort-merge join keeps a cited work's yearly rows adjacent, so its title compresses well in the next shuffle.
        reference_counts = deltas.full_citation_counts(
            corpus.read(), num_partitions
        ).hint("merge")
        enriched = citations.filter_with_issn(
            deltas.looked_up(reference_counts, loading.load_resolved_catalog(workspace))
        )
        partitioned = table.zoned(enriched, _CITED, corpus.row_count(), num_partitions)
        return aggregate(
            partitioned.withColumn(
                "citations_non_oa", F.col("citations_total") - F.col("citations_oa")
            )
        )

    def count_references_to(ids: DataFrame) -> DataFrame:
        return deltas.citation_count_deltas(
            deltas.explode_references_to(corpus.read(), ids)
        )

    def compute_changes(
        work_changes: DataFrame, catalog_changes: DataFrame
    ) -> DataFrame:
        count_deltas = _compute_citation_deltas(
            workspace,
            table,
            deltas.citation_count_deltas(work_changes),
            catalog_changes,
            count_references_to,
            CITATION_COUNTS,
        )
        return _compute_count_deltas(
            table,
            deltas.sum_by_title(count_deltas, grain, CITATION_COUNTS),
            aggregate,
            _CITED,
        )

    _update_incrementally(
        table,
        [corpus, workspace.cited_works],
        compute_full,
        compute_changes,
        corpus.row_count,
    )


def update_override_entries(
    workspace: Workspace, author_overrides: DataFrame, basis: str
) -> None:
    """Snapshot the overrides identified by `basis`, so that the authors affected by an edit can be detected."""
    table = workspace.override_entries
    if _get_pending_increments(table, [], basis) is None:
        _reconcile(
            table,
            authors.override_entries(author_overrides).distinct(),
            basis,
            author_overrides.count,
        )


def update_authorships(
    workspace: Workspace, org: OrgChart, fallbacks: Sequence[SchoolFallback], basis: str
) -> None:
    """Update authorship assignments using the org chart, keywords and fallbacks identified by `basis`.

    Affiliation text is matched only for changed works. This can affect how their old and new authors are classified,
    so all authorships of those authors are reassigned from their stored match results. The same applies to authors
    whose overrides have changed.
    """
    table = workspace.authorships
    corpus = workspace.corpus
    overrides = workspace.override_entries

    def compute_full() -> DataFrame:
        rows = deltas.assign_authorships(
            affiliations.classify_works(corpus.read(), org, fallbacks),
            overrides.read(),
            org,
        )
        # The classification makes up most of each row, so sorting by it improves compression in the bucketing shuffle.
        return rows.sortWithinPartitions("status", "departments", "schools")

    def compute_changes(
        work_changes: DataFrame, override_changes: DataFrame
    ) -> DataFrame:
        work_changes = _materialize_rows(
            deltas.net_changes(
                work_changes, ["id", "publication_year", "authorships_json"]
            )
        )
        affected_authors = union_tables(
            [
                affiliations.stored_authorships(work_changes),
                override_changes.select("author_id"),
            ]
        )
        before = lookup_stored_rows(
            table, _materialize_rows(affected_authors.select(deltas.owner()).distinct())
        )
        changed_ids = work_changes.select(F.col("id").alias("work_id"))
        incoming = affiliations.classify_works(
            work_changes.filter("sign > 0"), org, fallbacks
        )
        reassignments = deltas.reassignment_changes(
            union_tables(anti_join_parts(before, changed_ids)),
            incoming,
            overrides.read(),
            org,
        )
        return deltas.net_changes(
            union_tables(
                [
                    deltas.with_sign(filter_by_keys(before, changed_ids), -1),
                    reassignments,
                ]
            ),
            before.columns,
        )

    _update_incrementally(
        table,
        [corpus, overrides],
        compute_full,
        compute_changes,
        corpus.row_count,
        basis,
    )


def update_credits(
    workspace: Workspace, window: YearRange, colleges: Mapping[str, Sequence[str]]
) -> None:
    """Update the unit credits. Each stores its authorship count, so a work's other authors need not be read."""
    table = workspace.credits
    authorships = workspace.authorships

    def count_credits(assignments: DataFrame) -> DataFrame:
        return deltas.summed_credits(
            deltas.credit_count_deltas(assignments, window, colleges)
        )

    def compute_full() -> DataFrame:
        return count_credits(deltas.with_sign(authorships.read()))

    def compute_changes(assignment_changes: DataFrame) -> DataFrame:
        return _compute_count_deltas(
            table, count_credits(assignment_changes), deltas.summed_credits, UNIT_KEY
        )

    _update_incrementally(
        table,
        [authorships],
        compute_full,
        compute_changes,
        authorships.row_count,
        digest(window, colleges),
    )


def update_unit_citations(workspace: Workspace, window: YearRange) -> None:
    """Update citation counts per unit and journal, exploding only works whose references or credits have changed.

    The join delta is (credit changes joined to current works) plus (work changes joined to previous credits).
    """
    table = workspace.unit_citations
    corpus = workspace.corpus

    def read_works_in_window() -> DataFrame:
        return (
            corpus.read()
            .filter(window.hold_year("publication_year"))
            .select("id", "type", "referenced_works")
        )

    def count_references_to(ids: DataFrame) -> DataFrame:
        works = _materialize_rows(
            deltas.explode_references_to(read_works_in_window(), ids)
        )
        credits = deltas.with_sign(
            lookup_stored_rows(
                workspace.credits, works.withColumnRenamed("id", "work_id")
            )
        )
        return deltas.counts_per_credit(deltas.unit_citation_deltas(credits, works))

    def compute_full() -> DataFrame:
        reference_counts = deltas.unit_citation_deltas(
            deltas.with_sign(workspace.credits.read()),
            deltas.with_sign(read_works_in_window()),
        )
        enriched = deltas.looked_up(
            reference_counts, loading.load_resolved_catalog(workspace)
        )
        return deltas.summed_unit_citations(deltas.counts_per_credit(enriched))

    def compute_changes(
        work_changes: DataFrame, credit_changes: DataFrame, catalog_changes: DataFrame
    ) -> DataFrame:
        work_changes = _materialize_rows(
            deltas.net_changes(work_changes, ["id", "type", "referenced_works"])
        )
        credit_changes = _materialize_rows(
            deltas.net_changes(credit_changes, ["work_id", *UNIT_KEY, "credit"])
        )
        current_works = deltas.with_sign(
            lookup_stored_rows(
                corpus, credit_changes.withColumnRenamed("work_id", "id")
            )
        )
        current_credits = deltas.with_sign(
            lookup_stored_rows(
                workspace.credits, work_changes.withColumnRenamed("id", "work_id")
            )
        )
        previous_credits = union_tables(
            [current_credits, deltas.negate_counts(credit_changes, ["sign"])]
        )
        reference_deltas = union_tables(
            [
                deltas.unit_citation_deltas(credit_changes, current_works),
                deltas.unit_citation_deltas(previous_credits, work_changes),
            ]
        )
        count_deltas = _compute_citation_deltas(
            workspace,
            table,
            deltas.counts_per_credit(reference_deltas),
            catalog_changes,
            count_references_to,
            ["count"],
        )
        return _compute_count_deltas(
            table,
            deltas.summed_unit_citations(count_deltas),
            deltas.summed_unit_citations,
            [*UNIT_KEY, "credit"],
        )

    _update_incrementally(
        table,
        [corpus, workspace.credits, workspace.cited_works],
        compute_full,
        compute_changes,
        corpus.row_count,
    )


def log_changes(workspace: Workspace, refresh_id: str) -> None:
    """Append the VIEWS rows that changed since the last entry to the `change_log`, once per refresh.

    Entries are numbered from the initial build, which is entry 0 and has no previous state to compare against.
    """
    change_log = workspace.change_log
    tables = [getattr(workspace, view.table) for view in VIEWS.values()]
    tag = _version_tag(refresh_id, tables)
    if not change_log.exists():
        change_log.append(change_log.read([]), tag)
    elif (latest := change_log.history()[-1]).tag != tag:
        entries = {
            name: deltas.to_change_log(
                view.shows(_changes_since(table, int(number))), view.key, view.values
            )
            for (name, view), table, number in zip(
                VIEWS.items(), tables, latest.tag.split(".")[1:]
            )
        }
        change_log.append(
            union_with_source(entries, "table_name").withColumn(
                "refresh_no", F.lit(latest.number)
            ),
            tag,
        )


def read_logged_views(workspace: Workspace) -> dict[str, DataFrame]:
    """Read the VIEWS as of the last log entry. The snapshot is consistent even if a refresh is running or failed."""
    _, *version_numbers = workspace.change_log.require_current()[-1].tag.split(".")
    return {
        name: view.read(workspace, int(number))
        for (name, view), number in zip(VIEWS.items(), version_numbers)
    }


def _changes_since(table: KeyedTable, version_number: int) -> DataFrame:
    increments = table.increments_since(version_number)
    if increments is None:
        return union_tables(
            [
                deltas.with_sign(table.as_of(version_number).read(), -1),
                deltas.with_sign(table.read()),
            ]
        )
    return table.changes(increments)
