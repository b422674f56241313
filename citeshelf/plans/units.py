"""Publication and citation reports per department, school and college over the configured rolling window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeshelf.jobs import dashboards
from citeshelf.jobs.overlap import run_concurrently
from citeshelf.operators import documents, units, works
from citeshelf.operators.journals import journal_details
from citeshelf.operators.ranking import TOP_N
from citeshelf.operators.units import UNIT_KEY
from citeshelf.plans.corpus import open_corpus, open_with_workspace
from citeshelf.sources.scratch import materialize


def unit_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits each work in full to every unit that it belongs to."""
    return open_corpus(spark, data_dir).credits


def unit_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the units that have works, in the order used by the dashboard's unit selector."""
    corpus = open_corpus(spark, data_dir)
    return units.unit_directory(corpus.credits, corpus.org)


def unit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts each unit's articles and outgoing citations, reporting joint appointments separately."""
    corpus = open_corpus(spark, data_dir)
    corpus.credit_while(lambda: corpus.catalog, lambda: corpus.much_cited)
    citations = units.unit_citations(
        corpus.credits, corpus.recent_works, corpus.catalog, corpus.much_cited
    )
    return units.unit_stats(corpus.credited_with_category, citations)


def unit_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts each unit's articles per year."""
    return works.publication_trends(
        open_corpus(spark, data_dir).unit_articles, by=UNIT_KEY
    )


def unit_oa_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts each unit's articles per open-access status."""
    return works.oa_breakdown(open_corpus(spark, data_dir).unit_articles, by=UNIT_KEY)


def unit_top_funders(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Ranks the funders of each unit's articles."""
    return works.top_funders(open_corpus(spark, data_dir).unit_articles, n, by=UNIT_KEY)


def unit_top_cited_works(
    spark: SparkSession, data_dir: str, n: int = works.TOP_WORKS
) -> DataFrame:
    """Lists each unit's most cited articles."""
    corpus = open_corpus(spark, data_dir)
    return works.top_cited_works(
        corpus.unit_articles, corpus.settings.links, n, by=UNIT_KEY
    )


def unit_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarises each unit's confidently classified books: totals, top series and most cited titles."""
    corpus = open_corpus(spark, data_dir)
    books = materialize(units.confident_books(corpus.credited_with_category))
    return works.books_summary(books, corpus.settings.links, by=UNIT_KEY)


def unit_top_journals_published(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Ranks the journals that each unit publishes in."""
    corpus = open_corpus(spark, data_dir)
    corpus.credit_while(lambda: corpus.stored_summary)
    return units.top_journals(
        units.published_issns(corpus.credited), corpus.stored_summary, n
    )


def unit_top_journals_cited(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Ranks the journals that each unit cites, which are the ones its researchers need access to."""
    return units.top_journals(*open_corpus(spark, data_dir).unit_cited_journals(), n)


def unit_top_publishers(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Ranks the publishers of each unit's articles, after resolving one level of aliases."""
    corpus = open_corpus(spark, data_dir)
    published_issns = units.published_issns(corpus.credited)
    return units.top_publishers(
        published_issns,
        journal_details(corpus.metadata),
        corpus["publisher_aliases"],
        n,
    )


def build_unit_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """Writes the JSON bundle of all unit pages for the window ending in `end_year` and returns its metrics."""
    corpus, workspace = open_with_workspace(spark, data_dir, output_dir)

    def build_summary() -> DataFrame:
        corpus.resolve_once()
        return corpus.corrected_summary

    run_concurrently(
        spark,
        lambda: workspace.summary.ensure(build_summary),
        lambda: workspace.assignments.ensure(lambda: corpus.assignments),
    )
    window = corpus.settings.window(end_year)
    credits = units.credit_units(
        workspace.assignments.read(), window, corpus.settings.colleges
    )
    recent_works = corpus.works_to_credit(window)
    credited_works = dashboards.materialize_credited_works(
        corpus, credits, recent_works
    )
    citations = units.unit_citations(
        credited_works, recent_works, corpus.catalog, corpus.much_cited, by=["issn_l"]
    )
    dashboards.build_unit_pages(
        workspace, corpus, window, credited_works, materialize(citations)
    )
    return documents.unit_entries(workspace.unit_pages.read())
