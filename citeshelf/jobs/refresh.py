"""The routine refresh pipeline, from landed pages to both dashboard documents.

Each stage has a signature derived from its input files, its settings and the signatures of its upstream stages. A
refresh runs only the stages that have not completed with their current signature. The DELTA_STAGES process changes
incrementally, while the other stages write the files consumed by users and dashboards.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from citeshelf.jobs import dashboards, departments, journal_tables, loading, maintained
from citeshelf.jobs.overlap import run_in_dependency_order, run_concurrently
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators.org_chart import OrgChart
from citeshelf.sources import schemas
from citeshelf.sources.deliveries import InputFileTracker
from citeshelf.sources.inputs import InputReader, digest
from citeshelf.sources.tables import ADDED, DEFAULT_TAG, Table, Version, VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshRun:
    """Stage implementations, bound to one workspace and one snapshot of the inputs."""

    out: Workspace
    inputs: InputReader
    fingerprints: Mapping[str, int | None]
    signatures: Mapping[str, str]
    portions: int | None

    def _delivered(self, source: str, listing: Table) -> InputFileTracker:
        tracker = InputFileTracker(
            self.inputs, source, listing, digest(self.fingerprints[source])
        )
        tracker.take_stock()
        return tracker

    def _portions(self, source: str) -> int:
        return loading.get_batch_count(self.inputs, source, self.portions)

    @cached_property
    def works(self) -> DataFrame:
        return self.out.corpus.read().select(*schemas.WORKS.names)

    def load_pages(self) -> None:
        pages = self.inputs["work_pages"]
        home_ids = self.inputs.settings.home_ids
        loading.ingest_pages(self.out, pages, home_ids, self._portions("work_pages"))

    def store_corpus(self) -> None:
        maintained.update_corpus(
            self.out, self._delivered("works", self.out.work_files)
        )

    def resolve_cited_works(self) -> None:
        catalog = self._delivered("referenced_works", self.out.catalog_files)
        maintained.update_cited_works(self.out, catalog, self._portions(catalog.name))

    def tally(self) -> None:
        updates = (
            maintained.update_publication_counts,
            maintained.update_citation_counts,
        )
        run_concurrently(
            self.inputs.spark, *[partial(update, self.out) for update in updates]
        )

    def write_counts(self) -> None:
        yearly_counts = [
            maintained.VIEWS[name].read(self.out)
            for name in ("works_by_journal_year", "citation_matrix")
        ]
        journal_tables.write_count_tables(self.out, *yearly_counts)

    def collect_metadata(self) -> None:
        sources = self._delivered("raw_sources", self.out.source_files)
        loading.update_journal_metadata(self.out, sources, self._portions(sources.name))

    def merge_metadata(self) -> None:
        journal_tables.merge_metadata(self.out)

    def correct_titles(self) -> None:
        journal_tables.reapply_title_overrides(self.out, self.inputs["title_overrides"])

    def consolidate(self) -> None:
        journal_tables.consolidate_titles(self.out)

    def build_overview(self) -> None:
        dashboards.build_overview(self.out, self.inputs, self.works)

    def classify(self) -> None:
        chart, patterns, overrides = (
            self.inputs[name] for name in CLASSIFICATION_RULES
        )
        org = OrgChart(chart, patterns)
        fallbacks = self.inputs.settings.fallbacks
        *rule_fingerprints, overrides_fingerprint = map(
            self.fingerprints.get, CLASSIFICATION_RULES
        )
        maintained.update_override_entries(
            self.out, overrides, digest(overrides_fingerprint)
        )
        maintained.update_authorships(
            self.out, org, fallbacks, digest(*rule_fingerprints, fallbacks)
        )

    def credit(self) -> None:
        maintained.update_credits(
            self.out, self.inputs.settings.window(), self.inputs.settings.colleges
        )

    def log_changes(self) -> None:
        maintained.log_changes(self.out, self.signatures["log"])

    def write_worklists(self) -> None:
        departments.write_worklists(self.out, self.out.authorships.read())

    def tally_units(self) -> None:
        maintained.update_unit_citations(self.out, self.inputs.settings.window())

    def build_unit_pages(self) -> None:
        window = self.inputs.settings.window()
        credits = maintained.VIEWS["unit_credits"].read(self.out)
        works_in_window = self.works.filter(window.hold_year("publication_year"))
        credited_works = dashboards.materialize_credited_works(
            self.inputs, credits, works_in_window
        )
        resolved_citations = self.out.unit_citations.read().filter("NOT pending")
        dashboards.build_unit_pages(
            self.out, self.inputs, window, credited_works, resolved_citations
        )


class Stage(NamedTuple):
    """A refresh step with its upstream stages (`after`), input tables (`reads`) and the `settings` it depends on."""

    work: Callable[[RefreshRun], object]
    after: tuple[str, ...] = ()
    reads: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


_DISPLAY_RULES = ("publisher_aliases", "excluded_book_sources")
CLASSIFICATION_RULES = ("org_chart", "school_patterns", "author_overrides")

OVERVIEW_STAGES = {
    "pages": Stage(
        RefreshRun.load_pages, reads=("work_pages",), settings=("home_ids",)
    ),
    "corpus": Stage(RefreshRun.store_corpus, after=("pages",), reads=("works",)),
    "cited_works": Stage(
        RefreshRun.resolve_cited_works, after=("corpus",), reads=("referenced_works",)
    ),
    "tallies": Stage(RefreshRun.tally, after=("cited_works",)),
    "counts": Stage(RefreshRun.write_counts, after=("tallies",)),
    "metadata": Stage(
        RefreshRun.collect_metadata, after=("counts",), reads=("raw_sources",)
    ),
    "merge": Stage(RefreshRun.merge_metadata, after=("metadata",)),
    "titles": Stage(
        RefreshRun.correct_titles, after=("merge",), reads=("title_overrides",)
    ),
    "consolidate": Stage(RefreshRun.consolidate, after=("titles",)),
    "overview": Stage(
        RefreshRun.build_overview,
        after=("consolidate",),
        reads=_DISPLAY_RULES,
        settings=("links",),
    ),
}

UNIT_STAGES = {
    "classify": Stage(
        RefreshRun.classify,
        after=("corpus",),
        reads=CLASSIFICATION_RULES,
        settings=("fallbacks",),
    ),
    "credits": Stage(
        RefreshRun.credit,
        after=("classify",),
        settings=("report_year", "window_years", "colleges"),
    ),
    "log": Stage(RefreshRun.log_changes, after=("tallies", "credits")),
    "worklists": Stage(RefreshRun.write_worklists, after=("classify",)),
    "unit_tallies": Stage(RefreshRun.tally_units, after=("cited_works", "credits")),
    "unit_pages": Stage(
        RefreshRun.build_unit_pages,
        after=("titles", "unit_tallies"),
        reads=_DISPLAY_RULES,
        settings=("links",),
    ),
}

DELTA_STAGES = (
    "pages",
    "corpus",
    "cited_works",
    "tallies",
    "classify",
    "credits",
    "log",
)


class Build(NamedTuple):
    """Output version numbers at the end of a refresh; 0 for an output that did not exist."""

    cited_works: int
    summary: int
    overview: int
    unit_pages: int
    change_log: int = 0


class ProgressLog:
    """A checkpoint log recording the start, completed stages and end of each refresh in a workspace."""

    BEGUN, BUILT = "begun", "built"

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._log = VersionedFolder(workspace.root / "_refresh")
        self._writing = Lock()

    def _note(self, tag: str, metadata: Mapping[str, object]) -> None:
        with self._log.new_version(ADDED, tag) as folder:
            (folder / "facts.json").create(json.dumps(metadata))

    def _notes(self, tag: str) -> list[Version]:
        return [version for version in self._log.history() if version.tag == tag]

    @staticmethod
    def _facts(entry: Version) -> dict:
        return json.loads((entry.folder / "facts.json").read_text())

    def begin(self, inputs: InputReader, valid_signatures: Mapping[str, str]) -> None:
        """Record a refresh start. Stages not in `valid_signatures` are invalidated, even if the inputs later revert."""
        self._note(
            self.BEGUN,
            {
                "data_dir": inputs.folder.absolute_path(),
                "still_valid": valid_signatures,
            },
        )

    def finish(self, stage: str, signature: str) -> None:
        with self._writing, self._log.new_version(ADDED, f"{stage}.{signature}"):
            log.info("The stage '%s' has finished.", stage)

    def end(self) -> None:
        if self._log.history()[-1].tag != self.BUILT:
            self._note(
                self.BUILT,
                {
                    name: getattr(self._workspace, name).latest_number()
                    for name in Build._fields
                },
            )

    def finished(self) -> dict[str, str]:
        """Return the signature of each completed stage."""
        for start_entry in self._notes(self.BEGUN)[-1:]:
            later_tags = [
                version.tag
                for version in self._log.history()
                if version.number > start_entry.number
            ]
            return self._facts(start_entry)["still_valid"] | dict(
                tag.split(".") for tag in later_tags if tag != self.BUILT
            )
        return {}

    def builds(self) -> list[Build]:
        """Return the output versions of each completed refresh, oldest first, excluding no-op runs."""
        return [Build(**self._facts(entry)) for entry in self._notes(self.BUILT)]

    def data_dir(self) -> str | None:
        """Return the data directory of the latest refresh, or None if no refresh has run."""
        start_entries = self._notes(self.BEGUN)
        return self._facts(start_entries[-1])["data_dir"] if start_entries else None


def refresh(
    workspace: Workspace,
    inputs: InputReader,
    with_units: bool = True,
    num_batches: int | None = None,
) -> list[str]:
    """Run the stale stages, concurrently where possible, and return their names.

    An interrupted refresh resumes where it stopped, a completed one is a no-op, and an edit reruns only the dependent
    stages. Cited works and journals that are already resolved are looked up again only if their source files change.
    """
    return _run_stages(
        workspace,
        inputs,
        OVERVIEW_STAGES | UNIT_STAGES if with_units else OVERVIEW_STAGES,
        num_batches,
    )


def apply_changes(
    workspace: Workspace, inputs: InputReader, num_batches: int | None = None
) -> list[str]:
    """Refresh only the corpus, yearly counts, assignments, credits and change log.

    This is cheap enough to run whenever a page lands. The next `refresh` writes the CSV files and the documents.
    """
    return _run_stages(workspace, inputs, DELTA_STAGES, num_batches)


def _run_stages(
    workspace: Workspace,
    inputs: InputReader,
    selected_stages: Collection[str],
    num_batches: int | None,
) -> list[str]:
    stages = OVERVIEW_STAGES | UNIT_STAGES
    fingerprints = inputs.fingerprints(
        {table for stage in stages.values() for table in stage.reads}
    )
    signatures: dict[str, str] = {}
    for name, stage in stages.items():
        settings = [getattr(inputs.settings, setting) for setting in stage.settings]
        signatures[name] = digest(
            *map(signatures.get, stage.after),
            *map(fingerprints.get, stage.reads),
            *settings,
        )

    progress = ProgressLog(workspace)
    completed_signatures = progress.finished()
    valid_signatures = dict(completed_signatures.items() & signatures.items())
    pending = [
        name
        for name in stages
        if name in selected_stages and name not in valid_signatures
    ]
    if pending or valid_signatures != completed_signatures:
        progress.begin(inputs, valid_signatures)
    set_origins(workspace, signatures)
    run = RefreshRun(workspace, inputs, fingerprints, signatures, num_batches)

    def run_stage(name: str) -> None:
        stages[name].work(run)
        progress.finish(name, signatures[name])

    steps = {name: partial(run_stage, name) for name in pending}
    run_in_dependency_order(
        inputs.spark, steps, after={name: stages[name].after for name in pending}
    )
    progress.end()
    return pending


def set_origins(workspace: Workspace, signatures: Mapping[str, str]) -> None:
    """Record the stage signatures as the lineage of the workspace's counts and assignments."""
    workspace.set_origins(
        signatures.get("counts", DEFAULT_TAG), signatures.get("classify", DEFAULT_TAG)
    )
