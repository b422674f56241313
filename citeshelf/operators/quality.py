"""Data quality reports showing where records are dropped and which need manual correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named, struct_of
from citeshelf.functions.numbers import total
from citeshelf.functions.text import has_text
from citeshelf.operators import citations, journals
from citeshelf.operators.affiliations import classify_works
from citeshelf.operators.authors import NEEDS_REVIEW, SHARED_APPOINTMENT
from citeshelf.operators.joins import combine_metrics
from citeshelf.operators.org_chart import OrgChart
from citeshelf.operators.ranking import top_n
from citeshelf.operators.records import flatten_sources
from citeshelf.operators.units import UNIT_KEY, is_confident
from citeshelf.operators.versions import latest, top_n_latest
from citeshelf.operators.works import TOP_WORKS, title
from citeshelf.settings import YearRange
from citeshelf.sources.scratch import materialize


def optional_field_presence(works: DataFrame) -> DataFrame:
    """Report whether each row has funders and authorships, which may be missing from works fetched early on."""
    presence = named(
        n_funders=F.array_size("funder_names"),
        has_authorships=F.isnotnull("authorships_json"),
    )
    return works.select("id", "retrieved_at", "issn_l", "cited_by_count", *presence)


def coverage_metrics() -> list[Column]:
    """Return aggregates counting all journals and those with a publisher, no title, or neither title nor ISSN."""
    return named(
        journals=F.count("*"),
        with_publisher=F.count_if(has_text("publisher")),
        untitled=F.count_if(~has_text("source_name")),
        unidentified=F.count_if(~has_text("source_name") & ~has_text("issn_l")),
    )


def metadata_coverage(summary: DataFrame) -> DataFrame:
    return journals.with_text_columns(summary, ["publisher"]).agg(*coverage_metrics())


def consolidation_metrics() -> list[Column]:
    return named(
        title_groups=F.count("*"),
        merged_groups=F.count_if(F.col("n_issns_merged") > 1),
        works_counted=total("works_total"),
        citations_counted=total("citations_total"),
    )


def consolidation_totals(by_title: DataFrame) -> DataFrame:
    return by_title.agg(*consolidation_metrics())


def journal_table_audit(
    works: DataFrame,
    catalog: DataFrame,
    raw_sources: DataFrame,
    title_overrides: DataFrame,
) -> DataFrame:
    """Reconcile the journal tables with their inputs, returning a single row of metrics.

    Every work and every reference is either counted in the tables or reported under one exclusion reason.
    """
    per_name = citations.citation_tallies(works, catalog).groupBy(
        "resolved", "issn_l", "source_name"
    )
    citation_counts = materialize(
        per_name.agg(*[F.sum(name).alias(name) for name in citations.CITATION_COUNTS])
    )
    base_summary = citations.journal_summary(
        citations.to_publication_counts(works), citation_counts
    )
    enriched = journals.merge_metadata(base_summary, flatten_sources(raw_sources))
    summary = materialize(journals.apply_title_overrides(enriched, title_overrides))

    work_metrics = works.agg(
        F.count("*").alias("works_rows"),
        F.count_if(~has_text("issn_l")).alias("works_without_issn"),
    )
    citation_metrics = citation_counts.agg(
        total("citations_total").alias("reference_entries"),
        total("citations_total", F.col("resolved").isNull()).alias(
            "unresolved_entries"
        ),
        total("citations_total", F.col("resolved") & ~has_text("issn_l")).alias(
            "edges_without_issn"
        ),
    )
    coverage = metadata_coverage(summary).drop("unidentified")
    return combine_metrics(
        [
            coverage,
            consolidation_totals(journals.title_groups(summary)),
            work_metrics,
            citation_metrics,
        ]
    )


def _names_a_unit() -> Column:
    return F.col("status").isin("department", "school")


def _named_share() -> Column:
    return F.try_divide(F.count_if(_names_a_unit()), F.count("*")).alias("named_share")


def affiliation_granularity(classified: DataFrame) -> DataFrame:
    """Count the authorships per year that name a department, only a school, only the institution, or nothing."""
    return classified.groupBy("publication_year").agg(
        F.count("*").alias("authorships"),
        F.count_if(F.col("status") == "department").alias("with_department"),
        F.count_if(F.col("status") == "school").alias("school_only"),
        F.count_if(~_names_a_unit() & F.col("has_text")).alias("bare"),
        F.count_if(~F.col("has_text")).alias("no_text"),
        _named_share(),
    )


def sampled_affiliation_granularity(
    works: DataFrame, org: OrgChart, recent_years: YearRange, sample_size: int
) -> DataFrame:
    """Estimate the share of authorships that name a unit from a uniform sample of recent works.

    Sampling takes the ids with the smallest hashes, so it does not depend on row order. Only the sampled
    works' authorships are shuffled, parsed and matched.
    """
    population = latest(works).filter(recent_years.hold_year("publication_year"))
    sample = top_n_latest(works, population, [F.xxhash64("id"), "id"], sample_size)
    sizes = population.agg(
        F.count("*").alias("recent_works"),
        F.least(F.count("*"), F.lit(sample_size)).alias("sampled_works"),
    )
    classified = classify_works(sample, org)
    return combine_metrics(
        [
            sizes,
            classified.agg(F.count("*").alias("sampled_authorships"), _named_share()),
        ]
    )


def footnote_citation_skew(unit_works: DataFrame, n: int = TOP_WORKS) -> DataFrame:
    """Return each unit's top `n` footnote articles by citations made, with its footnote share of works and citations.

    `unit_works` is the output of `units.with_citations_made`.
    """
    unit_works = materialize(
        unit_works.select(*UNIT_KEY, "work_id", "credit", "citations_made")
    )
    footnote_citations = total("citations_made", ~is_confident())
    shares = unit_works.groupBy(*UNIT_KEY).agg(
        (F.count_if(~is_confident()) / F.count("*")).alias("footnote_work_share"),
        F.try_divide(footnote_citations, F.sum("citations_made")).alias(
            "footnote_citation_share"
        ),
    )
    footnotes = unit_works.filter(~is_confident()).drop("credit")
    return top_n(footnotes, [F.desc("citations_made"), "work_id"], n, by=UNIT_KEY).join(
        shares, UNIT_KEY
    )


def book_funnel(
    categorized: DataFrame, assignments: DataFrame, window: YearRange
) -> DataFrame:
    """Count the books that pass each stage of attribution to a unit, overall and within the year window."""
    is_shared = F.col("status") == SHARED_APPOINTMENT
    per_work = assignments.groupBy(F.col("work_id").alias("id")).agg(
        F.bool_or("has_text").alias("has_text"),
        F.bool_or(~is_shared & (F.col("status") != NEEDS_REVIEW)).alias("is_confident"),
        F.bool_or(is_shared).alias("is_shared"),
    )
    is_book = F.col("category") == "book"
    stages = {
        "typed_books": F.lit(True),
        "books": is_book,
        "with_authorship": is_book & F.col("has_text").isNotNull(),
        "with_text": is_book & F.col("has_text"),
        "confident": is_book & F.col("is_confident"),
        "footnote_only": is_book & ~F.col("is_confident") & F.col("is_shared"),
    }

    def build_funnel(scope: str, in_scope: Column) -> Column:
        return struct_of(
            scope=F.lit(scope),
            **{name: F.count_if(in_scope & passed) for name, passed in stages.items()},
        )

    funnels = F.array(
        build_funnel("all", F.lit(True)),
        build_funnel("window", window.hold_year("publication_year")),
    )
    typed_books = categorized.filter("type = 'book'").join(per_work, "id", "left")
    return typed_books.agg(funnels.alias("funnels")).select(F.inline("funnels"))


def spot_check_worklist(
    credited_works: DataFrame, assignments: DataFrame, max_books: int
) -> DataFrame:
    """List the books with a single home-institution authorship, in units that have at most `max_books` books.

    The catalog sometimes affiliates an unrelated author with the institution, which cannot be detected from the data.
    Such an error would affect a unit's page most for these authors, so they should be verified against another source.
    """
    books = credited_works.filter(is_confident() & (F.col("category") == "book"))
    books = materialize(books.select(*UNIT_KEY, "work_id", title().alias("title")))
    # Safe to broadcast: at most one row per unit, so no larger than the org chart.
    small_units = (
        books.groupBy(*UNIT_KEY)
        .agg(F.count("*").alias("unit_books"))
        .filter(F.col("unit_books") <= max_books)
    )
    authors = assignments.groupBy("work_id").agg(
        *named(authorships=F.count("*"), author_id=F.min("author_id"))
    )
    books_to_review = books.join(F.broadcast(small_units), UNIT_KEY).join(
        authors.filter("authorships = 1"), "work_id"
    )
    return books_to_review.select(
        *UNIT_KEY, "unit_books", "work_id", "title", "author_id"
    )
