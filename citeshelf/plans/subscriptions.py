"""Reports that support subscription, renewal and cancellation decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeshelf.operators import (
    citations,
    journal_graphs,
    publishers,
    readers,
    subscriptions,
)
from citeshelf.operators.joins import union_tables
from citeshelf.operators.journals import apply_title_overrides, journal_details
from citeshelf.operators.records import has_home_author
from citeshelf.plans.corpus import open_corpus
from citeshelf.sources import pages
from citeshelf.sources.scratch import materialize


def read_not_published_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds journals that the institution cites often but rarely publishes in."""
    return subscriptions.read_not_published(open_corpus(spark, data_dir).stored_summary)


def unit_core_journals(
    spark: SparkSession, data_dir: str, percent: int = 80
) -> DataFrame:
    """Finds the smallest set of journals that covers the given percentage of each unit's citations."""
    return subscriptions.core_journals(
        *open_corpus(spark, data_dir).unit_cited_journals(), percent
    )


def cancellation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports the impact per unit of cancelling each target list."""
    corpus = open_corpus(spark, data_dir)
    return subscriptions.cancellation_impact(corpus.unit_cited_issns(), corpus.targets)


def journal_citing_authors(
    spark: SparkSession, data_dir: str, end_year: int | None = None
) -> DataFrame:
    """Counts each journal's citing authors in the window and lists those to consult before cancelling it."""
    corpus = open_corpus(spark, data_dir)
    corpus.resolve_once()
    titles = apply_title_overrides(corpus.summary, corpus["title_overrides"]).select(
        "issn_l", "source_name"
    )
    works = corpus.works_of(corpus.settings.window(end_year))
    return readers.citing_authors(
        works, corpus.catalog, materialize(titles), corpus.much_cited
    )


def backfile_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports the age of each journal's cited volumes, to assess whether back issues are worth buying."""
    return subscriptions.backfile_use(open_corpus(spark, data_dir).yearly_citations)


def approx_citation_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates the distribution of citation ages per research field."""
    corpus = open_corpus(spark, data_dir)
    yearly_counts = citations.yearly_citation_counts(
        corpus.works, corpus.catalog, by=["topic_field"]
    )
    return subscriptions.citation_ages(yearly_counts, "topic_field")


def approx_cited_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates the number of distinct cited and citing works per journal."""
    corpus = open_corpus(spark, data_dir)
    return subscriptions.cited_breadth(
        citations.citation_edges(corpus.works, corpus.catalog)
    )


def forecast_journal_demand(
    spark: SparkSession, data_dir: str, end_year: int | None = None
) -> DataFrame:
    """Fits each journal's citation trend over the window and forecasts the following year."""
    corpus = open_corpus(spark, data_dir)
    return subscriptions.forecast_demand(
        corpus.yearly_citations, corpus.settings.window(end_year)
    )


def publisher_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the titles that changed publisher, with the publication years under each."""
    corpus = open_corpus(spark, data_dir)
    return publishers.publisher_switches(
        corpus.corrected_summary, corpus.works, corpus["publisher_aliases"]
    )


def publisher_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates work and citation counts by ultimate parent publisher."""
    corpus = open_corpus(spark, data_dir)
    return publishers.publisher_group_totals(
        corpus.enriched_summary, corpus["publisher_aliases"]
    )


def publisher_charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums the institution's open-access charges at list price by publisher and year, for use in negotiations.

    Prices come from the nested records and the landed pages. Works with no price in either are counted as unknown.
    """
    corpus = open_corpus(spark, data_dir)
    raw_works = union_tables(
        [corpus["raw_works"], pages.work_records(corpus["work_pages"])]
    )
    charges = publishers.works_with_charges(
        corpus.works, raw_works.filter(has_home_author(corpus.settings.home_ids))
    )
    return publishers.publisher_charge_totals(
        charges, journal_details(corpus.metadata), corpus["publisher_aliases"]
    )


def cocited_journals(
    spark: SparkSession, data_dir: str, n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Finds the journals most often co-cited with each journal, so that they can be reviewed together."""
    corpus = open_corpus(spark, data_dir)
    hot_keys = citations.much_cited(corpus.works)
    references = citations.resolve_references(
        corpus.current_works, corpus.catalog, "id", hot=hot_keys
    )
    return journal_graphs.cocited_journals(references, n, min_shared)


def journal_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups ISSNs into journal families across any number of publisher and title changes."""
    corpus = open_corpus(spark, data_dir)
    return journal_graphs.journal_families(
        corpus["raw_sources"], corpus["title_overrides"]
    )


def journal_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores journals by their influence in the institution's citation graph."""
    corpus = open_corpus(spark, data_dir)
    return journal_graphs.journal_influence(corpus.works, corpus.catalog)
