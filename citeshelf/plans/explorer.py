"""Reports computed directly from raw catalog records, with no load step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from citeshelf.operators import explorer
from citeshelf.plans.corpus import open_corpus
from citeshelf.settings import YearRange

# Registry IDs of the example university, and of its health network and affiliated hospital.
UNIVERSITY = ("https://registry.example/r1",)
CLINICAL_PARTNERS = ("https://registry.example/r2", "https://registry.example/r3")


def select_works_by_institution(
    spark: SparkSession,
    data_dir: str,
    rors: Sequence[str] = CLINICAL_PARTNERS,
    first_year: int = 2024,
    last_year: int = 2025,
) -> DataFrame:
    """Select works in the year range that have an author at any of the given institutions."""
    matching_works = explorer.select_works(
        open_corpus(spark, data_dir)["raw_works"],
        rors,
        YearRange(first_year, last_year),
    )
    return matching_works.select(
        "id", "publication_date", "cited_by_count", "matching_authorships"
    )


def live_explorer_report(
    spark: SparkSession,
    data_dir: str,
    rors: Sequence[str] = UNIVERSITY,
    first_year: int = 2024,
    last_year: int = 2025,
    limit: int = explorer.DEFAULT_LIMIT,
) -> DataFrame:
    """Compute all explorer panels over the most cited works for the given institutions and years."""
    return explorer.report(
        open_corpus(spark, data_dir)["raw_works"],
        rors,
        YearRange(first_year, last_year),
        limit,
    )


def live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for the raw records, including estimated total article processing charges."""
    return explorer.stats(open_corpus(spark, data_dir)["raw_works"])


def live_oa_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per open-access status, giving the open-access flag precedence over the status field."""
    return explorer.oa_breakdown(open_corpus(spark, data_dir)["raw_works"])


def top_concepts(
    spark: SparkSession, data_dir: str, n: int = explorer.PANEL_SIZE
) -> DataFrame:
    """Rank the high-level concepts in the raw records."""
    return explorer.top_concepts(open_corpus(spark, data_dir)["raw_works"], n)


def label_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's venue name from the best available field."""
    return explorer.with_venue(open_corpus(spark, data_dir)["raw_works"]).select(
        "id", "retrieved_at", "venue", "rule"
    )


def top_venues(
    spark: SparkSession, data_dir: str, n: int = explorer.PANEL_SIZE
) -> DataFrame:
    """Rank the venues in the raw records, grouping unresolved venues into a single entry."""
    return explorer.top_venues(open_corpus(spark, data_dir)["raw_works"], n)


def top_page_funders(
    spark: SparkSession, data_dir: str, n: int = explorer.PANEL_SIZE
) -> DataFrame:
    """Rank funders in the landed JSON pages, supporting both schemas of the funder field."""
    return explorer.top_page_funders(open_corpus(spark, data_dir)["work_pages"], n)


def top_grant_funders(
    spark: SparkSession, data_dir: str, n: int = explorer.PANEL_SIZE
) -> DataFrame:
    """Rank funders from the records' legacy grants field."""
    return explorer.top_grant_funders(open_corpus(spark, data_dir)["raw_works"], n)
