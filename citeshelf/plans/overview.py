"""Institution-wide publication reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citeshelf.jobs import dashboards, journal_tables
from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import works
from citeshelf.operators.ranking import TOP_N
from citeshelf.plans.corpus import open_corpus, open_with_workspace


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics: works, open access, citations received and distinct journals."""
    return works.overview_stats(open_corpus(spark, data_dir).works)


def publication_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works per year."""
    return works.publication_trends(open_corpus(spark, data_dir).works)


def oa_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works per open-access status."""
    return works.oa_breakdown(open_corpus(spark, data_dir).works)


def top_funders(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Rank funders by mention count."""
    return works.top_funders(open_corpus(spark, data_dir).works, n)


def top_topic_fields(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Rank research fields using work-level topics."""
    return works.top_topic_fields(open_corpus(spark, data_dir).works, n)


def top_cited_works(
    spark: SparkSession, data_dir: str, n: int = works.TOP_WORKS
) -> DataFrame:
    """List the most cited works with their URLs."""
    corpus = open_corpus(spark, data_dir)
    return works.top_cited_works(corpus.works, corpus.settings.links, n)


def categorize_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize works as `article`, `book` or `other`. Books from excluded sources count as `other`."""
    corpus = open_corpus(spark, data_dir)
    return corpus.categorized(corpus.works).select(
        "id", "retrieved_at", "type", "category"
    )


def books_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize works in the `book` category: totals, top series and most cited titles."""
    corpus = open_corpus(spark, data_dir)
    return works.books_summary(corpus.categorized(corpus.works), corpus.settings.links)


def other_work_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works categorized as neither articles nor books, per type."""
    corpus = open_corpus(spark, data_dir)
    return works.other_work_types(corpus.categorized(corpus.works))


def fiscal_year_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = "2024-07-01",
    end: str = "2025-06-30",
) -> DataFrame:
    """Write the listing of works published in the fiscal year from `start` to `end`, inclusive."""
    corpus = open_corpus(spark, data_dir)
    table = Workspace(spark, output_dir).fiscal_year_listing
    period = date.fromisoformat(start), date.fromisoformat(end)
    table.replace(works.published_between(corpus.works, *period, corpus.settings.links))
    return table.read()


def build_overview_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the overview dashboard's JSON document and return its metrics as rows.

    The dashboard uses the stored journal tables, falling back to per-ISSN rows if titles are not consolidated.
    The summary and consolidated tables are built first only if the workspace has no summary for these works.
    """
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)
    if not workspace.summary.is_usable():
        workspace.summary.replace(corpus.corrected_summary)
        journal_tables.consolidate_titles(workspace)
    dashboards.build_overview(workspace, corpus, corpus.works)
    return dashboards.read_overview_entries(workspace.overview)
