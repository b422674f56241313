"""Jobs that build the overview and unit dashboard documents from the stored tables."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import documents, journals, units
from citeshelf.operators.org_chart import OrgChart
from citeshelf.operators.works import with_category
from citeshelf.settings import YearRange
from citeshelf.sources import schemas
from citeshelf.sources.inputs import InputReader
from citeshelf.sources.scratch import materialize
from citeshelf.sources.tables import JsonDocument

log = logging.getLogger(__name__)


def load_journal_table(workspace: Workspace) -> DataFrame:
    """Read the by-title table, falling back to the per-ISSN summary in the same schema (without `rank`)."""
    if workspace.summary_by_title.is_usable():
        return workspace.summary_by_title.read()
    log.warning(
        "There is no by-title table in %s, so each ISSN stands for a journal.",
        workspace.root,
    )
    return journals.to_by_title_schema(workspace.summary.read())


def build_overview(
    workspace: Workspace,
    inputs: InputReader,
    works: DataFrame,
    generated_at: datetime | None = None,
) -> None:
    """Rebuild the overview document."""
    by_title = load_journal_table(workspace)
    if "rank" not in by_title.columns:
        by_title = journals.rank_titles(by_title)
    document = documents.overview_document(
        with_category(works, inputs["excluded_book_sources"]),
        workspace.summary.read(),
        by_title,
        inputs["publisher_aliases"],
        inputs["referenced_works"],
        inputs.settings.links,
        generated_at or datetime.now(UTC),
    )
    workspace.overview.replace(document, {documents.JOURNAL_TABLE: by_title})


def read_overview_entries(overview: JsonDocument) -> DataFrame:
    """Read the metrics from a stored overview document."""
    return documents.overview_entries(
        overview.read(),
        overview.read(schemas.SUMMARY_BY_TITLE, documents.JOURNAL_TABLE),
    )


def materialize_credited_works(
    inputs: InputReader, credits: DataFrame, works: DataFrame
) -> DataFrame:
    """Enrich credits with the work attributes shown on the unit pages and materialize the result.

    `works` must contain the latest row for each credited work.
    """
    categorized = with_category(
        works.drop("referenced_works", "authorships_json"),
        inputs["excluded_book_sources"],
    )
    return materialize(units.credited_works(credits, categorized))


def build_unit_pages(
    workspace: Workspace,
    inputs: InputReader,
    year_range: YearRange,
    credited_works: DataFrame,
    citations: DataFrame,
    generated_at: datetime | None = None,
) -> None:
    """Rebuild the document covering all units.

    Uses the stored summary, the output of `materialize_credited_works` and the stored per-ISSN citations.
    """
    summary = workspace.summary.read()
    published = units.published_issns(credited_works)
    cited = citations.filter(units.is_confident())
    rankings = {
        "top_journals_published": units.top_journals(published, summary),
        "top_journals_cited": units.top_journals(cited, summary),
        "top_publishers": units.top_publishers(
            published, summary, inputs["publisher_aliases"]
        ),
    }
    document = documents.unit_document(
        credited_works,
        units.unit_stats(credited_works, citations),
        units.unit_directory(
            credited_works, OrgChart(inputs["org_chart"], inputs["school_patterns"])
        ),
        rankings,
        year_range,
        inputs.settings.links,
        generated_at or datetime.now(UTC),
    )
    workspace.unit_pages.replace(document)
