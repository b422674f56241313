"""Tables shared by the reports, derived lazily from a data directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citeshelf.jobs import loading
from citeshelf.jobs.overlap import run_concurrently
from citeshelf.jobs.refresh import (
    CLASSIFICATION_RULES,
    OVERVIEW_STAGES,
    ProgressLog,
    set_origins,
)
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import (
    affiliations,
    authors,
    citations,
    journals,
    records,
    units,
)
from citeshelf.operators.org_chart import OrgChart
from citeshelf.operators.versions import latest, filter_latest
from citeshelf.operators.works import with_category
from citeshelf.settings import YearRange
from citeshelf.sources import hand_kept, schemas
from citeshelf.sources.files import MissingInputError
from citeshelf.sources.inputs import InputReader, digest
from citeshelf.sources.scratch import materialize


class Corpus(InputReader):
    """Input and derived tables. Each report creates its own instance, so reports share no state."""

    def workspace(self, output_dir: str | None) -> Workspace:
        """Return a workspace that can detect stored counts and assignments built from different inputs."""
        workspace = Workspace(self.spark, output_dir)
        if output_dir is not None:
            self._claim(workspace)
        return workspace

    def _claim(self, workspace: Workspace) -> None:
        works_hash, catalog_hash, *rule_hashes = self.fingerprints(
            ["works", "referenced_works", *CLASSIFICATION_RULES]
        ).values()
        workspace.set_origins(
            digest(works_hash, catalog_hash),
            digest(works_hash, *rule_hashes, self.settings.fallbacks),
        )

    @cached_property
    def works(self) -> DataFrame:
        """All retrieved versions of each work. The overview and journal tables count these rows."""
        return self["works"]

    @cached_property
    def current_works(self) -> DataFrame:
        return latest(self.works)

    @cached_property
    def catalog(self) -> DataFrame:
        return citations.prepare_catalog(self["referenced_works"])

    @cached_property
    def much_cited(self) -> dict[str, int]:
        return citations.much_cited(self.works)

    @cached_property
    def targets(self) -> DataFrame:
        return hand_kept.target_entries(self["target_lists"])

    def categorized(self, works: DataFrame) -> DataFrame:
        return with_category(works, self["excluded_book_sources"])

    @cached_property
    def citation_tallies(self) -> DataFrame:
        return citations.citation_tallies(self.works, self.catalog)

    def resolve_once(self) -> None:
        """Materialize citation counts per cited work, then derive the catalog and its hot keys from them."""
        counts = self.citation_tallies = materialize(self.citation_tallies)
        self.catalog, self.much_cited = citations.catalog_from_counts(
            counts
        ), citations.hot_keys_from_counts(counts)

    @cached_property
    def yearly_citations(self) -> DataFrame:
        """Citation counts broken down by journal, citing year and cited year."""
        return citations.yearly_citation_counts(self.works, self.catalog)

    @cached_property
    def summary(self) -> DataFrame:
        return citations.journal_summary(
            citations.to_publication_counts(self.works), self.citation_tallies
        )

    @cached_property
    def metadata(self) -> DataFrame:
        return records.flatten_sources(self["raw_sources"])

    @cached_property
    def enriched_summary(self) -> DataFrame:
        return journals.merge_metadata(self.summary, self.metadata)

    @cached_property
    def corrected_summary(self) -> DataFrame:
        return journals.apply_title_overrides(
            self.enriched_summary, self["title_overrides"]
        )

    @cached_property
    def by_title(self) -> DataFrame:
        return journals.consolidate_by_title(self.corrected_summary)

    @cached_property
    def stored_summary(self) -> DataFrame:
        return materialize(self.corrected_summary)

    @cached_property
    def org(self) -> OrgChart:
        return OrgChart(self["org_chart"], self["school_patterns"])

    @cached_property
    def classified(self) -> DataFrame:
        return affiliations.classify_works(
            self.current_works, self.org, self.settings.fallbacks
        )

    @cached_property
    def assignments(self) -> DataFrame:
        return authors.assign_units(self.classified, self["author_overrides"], self.org)

    @cached_property
    def credits(self) -> DataFrame:
        return units.credit_units(
            self.assignments, self.settings.window(), self.settings.colleges
        )

    def works_of(self, years: YearRange) -> DataFrame:
        """Return works whose latest version has a publication year in `years`."""
        return filter_latest(self.works, years.hold_year("publication_year"))

    def works_to_credit(self, years: YearRange) -> DataFrame:
        """Like `works_of`, but filter before deduplicating to avoid scanning other years.

        Works whose latest version has moved out of the range are retained, but match no credits in the join.
        """
        return latest(self.works.filter(years.hold_year("publication_year")))

    @cached_property
    def recent_works(self) -> DataFrame:
        return self.works_to_credit(self.settings.window())

    @cached_property
    def credited(self) -> DataFrame:
        return units.credited_works(self.credits, self.recent_works)

    @cached_property
    def credited_with_category(self) -> DataFrame:
        return units.credited_works(self.credits, self.categorized(self.recent_works))

    @cached_property
    def unit_articles(self) -> DataFrame:
        return units.confident_articles(self.credited)

    def credit_while(self, *tasks: Callable[[], object]) -> None:
        """Build `credits`, which materializes the classified authorships, while running `tasks` concurrently."""
        run_concurrently(self.spark, lambda: self.credits, *tasks)

    def unit_cited_issns(self) -> DataFrame:
        """Return the `count` of outgoing citations from each unit's articles per `issn_l`."""
        confident_credits = self.credits.filter(units.is_confident())
        return units.unit_citations(
            confident_credits,
            self.recent_works,
            self.catalog,
            self.much_cited,
            by=["issn_l"],
        )

    def unit_cited_journals(self) -> tuple[DataFrame, DataFrame]:
        """Return `unit_cited_issns` and `stored_summary`, reducing the catalog only once for both."""

        def materialize_summary() -> DataFrame:
            self.resolve_once()
            return self.stored_summary

        self.credit_while(materialize_summary)
        return self.unit_cited_issns(), self.stored_summary


class RefreshedCorpus(Corpus):
    """A corpus that reads expensive tables from a completed refresh's workspace instead of recomputing them."""

    def __init__(self, workspace: Workspace, progress: ProgressLog) -> None:
        super().__init__(workspace.root.spark, progress.data_dir())
        self.finished = progress.finished()
        if OVERVIEW_STAGES.keys() - self.finished.keys():
            raise MissingInputError(
                f"The refresh in {workspace.root} has not finished."
            )
        self.works = self.current_works = workspace.corpus.read().select(
            *schemas.WORKS.names
        )
        self.catalog = loading.load_resolved_catalog(workspace)
        self.citation_tallies = workspace.citations_by_journal.read()
        self.yearly_citations = workspace.citation_matrix.read()
        if "classify" in self.finished:
            self.assignments = workspace.authorships.read().select(
                *schemas.ASSIGNMENTS.names
            )

    def works_of(self, years: YearRange) -> DataFrame:
        return self.works.filter(years.hold_year("publication_year"))

    works_to_credit = works_of

    def _claim(self, workspace: Workspace) -> None:
        set_origins(workspace, self.finished)

    def resolve_once(self) -> None:
        """No-op: the refresh has already materialized the citation counts and catalog."""


def open_corpus(spark: SparkSession, path: str) -> Corpus:
    """Open a corpus from a data directory or from a workspace populated by a refresh."""
    workspace = Workspace(spark, path)
    progress = ProgressLog(workspace)
    return (
        RefreshedCorpus(workspace, progress)
        if progress.data_dir()
        else Corpus(spark, path)
    )


def open_with_workspace(
    spark: SparkSession, path: str, output_dir: str | None
) -> tuple[Corpus, Workspace]:
    corpus = open_corpus(spark, path)
    return corpus, corpus.workspace(output_dir)
