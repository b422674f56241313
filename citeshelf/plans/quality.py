"""Data quality checks for the data behind the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeshelf.operators import affiliations, authors, quality, units, upkeep
from citeshelf.operators.joins import union_tables, union_with_source
from citeshelf.operators.versions import filter_latest
from citeshelf.plans.corpus import open_corpus
from citeshelf.settings import YearRange
from citeshelf.sources.scratch import materialize

EXAMPLE_NAME = "Quillmere"


def journal_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metadata coverage, merged titles, and where works and references are dropped from the journal tables."""
    corpus = open_corpus(spark, data_dir)
    return quality.journal_table_audit(
        corpus.works, corpus.catalog, corpus["raw_sources"], corpus["title_overrides"]
    )


def title_fix_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List journals whose title is still missing or garbled after overrides."""
    return upkeep.title_fix_worklist(open_corpus(spark, data_dir).corrected_summary)


def suggest_title_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest title overrides using valid titles from other records with the same ISSN."""
    corpus = open_corpus(spark, data_dir)
    title_columns = {
        "works": "source_name",
        "referenced_works": "source_name",
        "raw_sources": "display_name",
    }
    candidates = union_tables(
        corpus[table].select("issn_l", F.col(name).alias("title"))
        for table, name in title_columns.items()
    )
    return upkeep.suggest_title_fixes(corpus.corrected_summary, candidates)


def audit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List manual overrides and aliases that have no effect, with the reason for each."""
    corpus = open_corpus(spark, data_dir)
    journals = materialize(corpus.enriched_summary.select("issn_l", "publisher"))
    author_ids = affiliations.stored_authorships(corpus.current_works).select(
        "author_id"
    )
    known_keys = {
        "title_overrides": [journals.select("issn_l")],
        "publisher_aliases": [journals.select("publisher")],
        "author_overrides": [author_ids, corpus.org.unit_names()],
    }
    return union_with_source(
        {
            name: upkeep.ineffective_corrections(corpus[name], *known_keys[name])
            for name in known_keys
        },
        "lookup",
    )


def find_institution_ids(
    spark: SparkSession, data_dir: str, name: str = EXAMPLE_NAME
) -> DataFrame:
    """List catalog institution IDs matching a name, to help verify the `home_ids` setting."""
    return upkeep.find_institution_ids(open_corpus(spark, data_dir)["raw_works"], name)


def unmatched_affiliation_phrases(
    spark: SparkSession, data_dir: str, min_authors: int = 2
) -> DataFrame:
    """Find recurring phrases in unclassified affiliations as candidates for new school keywords."""
    corpus = open_corpus(spark, data_dir)
    authorships = affiliations.stored_authorships(corpus.current_works).withColumn(
        "texts", F.col("raw_affiliations")
    )
    classified = affiliations.classify_authorships(
        authorships, corpus.org, corpus.settings.fallbacks
    )
    return upkeep.unmatched_phrases(classified, min_authors)


def affiliation_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authorships that mention a department or school, per year."""
    return quality.affiliation_granularity(open_corpus(spark, data_dir).classified)


def sampled_affiliation_granularity(
    spark: SparkSession, data_dir: str, years: int = 5, sample_size: int = 5_000
) -> DataFrame:
    """Estimate the share of authorships that mention a department or school from a sample of recent works."""
    corpus = open_corpus(spark, data_dir)
    end_year = corpus.settings.report_year
    return quality.sampled_affiliation_granularity(
        corpus.works, corpus.org, YearRange(end_year - years + 1, end_year), sample_size
    )


def propagation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest author-history propagation per department against authorships with an explicit department."""
    return authors.propagation_backtest(open_corpus(spark, data_dir).classified)


def footnote_citation_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """List units whose outgoing citations are skewed by shared-appointment works, and the works responsible."""
    corpus = open_corpus(spark, data_dir)
    works_with_citations = units.with_citations_made(
        corpus.credited, corpus.recent_works, corpus.catalog, corpus.much_cited
    )
    return quality.footnote_citation_skew(works_with_citations)


def book_classification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books at each classification stage to explain why some are missing from unit pages."""
    corpus = open_corpus(spark, data_dir)
    candidate_books = corpus.categorized(
        filter_latest(corpus.works, F.col("type") == "book")
    )
    return quality.book_funnel(
        candidate_books, corpus.assignments, corpus.settings.window()
    )


def spot_check_worklist(
    spark: SparkSession, data_dir: str, max_books: int = 3
) -> DataFrame:
    """List authors to verify in another database because one of a unit's few books is credited only through them."""
    corpus = open_corpus(spark, data_dir)
    return quality.spot_check_worklist(
        corpus.credited_with_category, corpus.assignments, max_books
    )
