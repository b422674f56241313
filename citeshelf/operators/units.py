"""Reports per unit (department, school or college). All units are computed in a single query plan.

A work counts in full for each of its units and is never prorated, so department totals do not sum to school totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import struct_of
from citeshelf.functions.lists import format_list, string_array_literal
from citeshelf.functions.numbers import coalesce_zero, total
from citeshelf.functions.text import has_text
from citeshelf.operators import journals, publishers
from citeshelf.operators.authors import NEEDS_REVIEW, SHARED_APPOINTMENT
from citeshelf.operators.citations import resolve_references
from citeshelf.operators.joins import union_tables
from citeshelf.operators.org_chart import OrgChart
from citeshelf.operators.ranking import TOP_N, rank_small_table, top_n
from citeshelf.operators.works import BOOK_COLUMNS, is_article
from citeshelf.settings import YearRange

UNIT_KEY = ["unit_kind", "unit"]
CREDITS = ("confident", "footnote")


def is_confident() -> Column:
    return F.col("credit") == "confident"


def credit_reasons(
    assignments: DataFrame,
    year_range: YearRange,
    colleges: Mapping[str, Sequence[str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each authorship in `year_range` into one row per unit it maps to, with `work_id` and `status`.

    The output is partitioned by work, so downstream aggregations and joins to the works can reuse the partitioning.
    """
    parent_colleges = [
        F.when(F.arrays_overlap("schools", string_array_literal(members)), college)
        for college, members in colleges.items()
    ]

    def to_unit_structs(kind: str, names: Column) -> Column:
        return F.transform(
            names, lambda name: struct_of(unit_kind=F.lit(kind), unit=name)
        )

    schools = F.concat("schools", F.array_compact(F.array(*parent_colleges)))
    units = F.concat(
        to_unit_structs("department", F.col("departments")),
        to_unit_structs("school", schools),
    )
    eligible = assignments.filter(
        year_range.hold_year("publication_year") & (F.col("status") != NEEDS_REVIEW)
    )
    return eligible.repartition("work_id").select(
        "work_id", "status", *keep, F.inline(units)
    )


def credit_units(
    assignments: DataFrame, year_range: YearRange, colleges: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per work and credited unit within `year_range`. Colleges are treated as schools.

    The `credit` is `footnote` if the unit is linked only through shared appointments, and `confident` otherwise.
    """
    credit = F.when(
        F.bool_and(F.col("status") == SHARED_APPOINTMENT), "footnote"
    ).otherwise("confident")
    return (
        credit_reasons(assignments, year_range, colleges)
        .groupBy("work_id", *UNIT_KEY)
        .agg(credit.alias("credit"))
    )


def credited_works(credits: DataFrame, works: DataFrame) -> DataFrame:
    """Join each credit to its work. `works` must have one row per id."""
    return credits.join(works, F.col("work_id") == F.col("id"))


def confident_articles(credited: DataFrame) -> DataFrame:
    """Filter to articles with confident credit, which feed each unit's charts and rankings."""
    return credited.filter(is_confident() & is_article())


def confident_books(credited: DataFrame) -> DataFrame:
    """Return the books for which each unit has confident credit.

    A unit's other credits collapse into one null placeholder row, which keeps it listed without affecting counts.
    """
    book = F.when(
        is_confident() & (F.col("category") == "book"), F.struct(*BOOK_COLUMNS)
    )
    return (
        credited.select(*UNIT_KEY, book.alias("book"))
        .distinct()
        .select(*UNIT_KEY, "book.*")
    )


def unit_citations(
    credits: DataFrame,
    works: DataFrame,
    catalog: DataFrame,
    hot: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count journal citations made by each unit's articles, grouped by `credit` and the `by` columns (e.g. `issn_l`).

    Each reference carries its work's credits through the catalog join, so it is shuffled once and counted locally.
    """
    work_credits = credits.groupBy("work_id").agg(
        F.collect_list(F.struct(*UNIT_KEY, "credit")).alias("credits")
    )
    citations = resolve_references(
        credited_works(work_credits, works.filter(is_article())),
        catalog,
        "credits",
        hot=hot,
    )
    return (
        citations.filter(has_text("issn_l"))
        .select(*by, F.inline("credits"))
        .groupBy(*UNIT_KEY, "credit", *by)
        .count()
    )


def with_citations_made(
    credited: DataFrame, works: DataFrame, catalog: DataFrame, hot: Mapping[str, int]
) -> DataFrame:
    """Return the credited articles with `citations_made`, the number of journal citations in each."""
    citations = resolve_references(
        works.filter(is_article()), catalog, "id", hot=hot
    ).filter(has_text("issn_l"))
    articles = credited.filter(is_article()).join(
        citations.groupBy("id").count(), "id", "left"
    )
    return articles.withColumn("citations_made", coalesce_zero("count"))


def unit_stats(credited: DataFrame, citations: DataFrame) -> DataFrame:
    """Count each unit's articles and `unit_citations` by credit type, plus the `other` works excluded from charts."""
    credit_filters = {credit: F.col("credit") == credit for credit in CREDITS}
    article_filter = F.col("category") == "article"
    return (
        union_tables([credited.select(*UNIT_KEY, "credit", "category"), citations])
        .groupBy(*UNIT_KEY)
        .agg(
            *[
                F.count_if(has_credit & article_filter).alias(
                    f"works_published_{credit}"
                )
                for credit, has_credit in credit_filters.items()
            ],
            *[
                total("count", has_credit).alias(f"citations_made_{credit}")
                for credit, has_credit in credit_filters.items()
            ],
            F.count_if(is_confident() & (F.col("category") == "other")).alias(
                "other_works_count"
            ),
        )
    )


def published_issns(credited: DataFrame) -> DataFrame:
    """Count each unit's confidently credited articles per `issn_l`."""
    return (
        confident_articles(credited)
        .filter(has_text("issn_l"))
        .groupBy(*UNIT_KEY, "issn_l")
        .count()
    )


def sum_by_journal_title(issn_counts: DataFrame, summary: DataFrame) -> DataFrame:
    """Roll up each unit's ISSN counts to `title_groups`, excluding sources that are not journals."""
    title_lookup = summary.select("issn_l", journals.title_key("issn_l"))
    titles = journals.filter_journal_sources(journals.title_groups(summary))
    counts = (
        issn_counts.join(title_lookup, "issn_l")
        .groupBy(*UNIT_KEY, "title_key")
        .agg(F.sum("count").alias("count"))
    )
    return counts.join(titles, "title_key").select(
        *UNIT_KEY, "title_key", "issn_ls", "name", "count"
    )


def top_journals(
    issn_counts: DataFrame, summary: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each unit's top `n` journals by consolidated title. `summary` is read several times."""
    ranked = top_n(
        sum_by_journal_title(issn_counts, summary),
        journals.journal_order(),
        n,
        by=UNIT_KEY,
    )
    return journals.with_issn_lists(ranked, summary)


def top_publishers(
    issn_counts: DataFrame,
    journal_details: DataFrame,
    publisher_aliases: DataFrame,
    n: int = TOP_N,
) -> DataFrame:
    """Return each unit's top `n` publishers. `journal_details` must have one row per ISSN, with its `publisher`."""
    publisher_lookup = journals.with_text_columns(
        journal_details, ["publisher"]
    ).select("issn_l", "publisher")
    counts = issn_counts.withColumnRenamed("count", "works_total").join(
        publisher_lookup, "issn_l"
    )
    return publishers.top_publishers(counts, publisher_aliases, n, by=UNIT_KEY)


def unit_directory(credits: DataFrame, org: OrgChart) -> DataFrame:
    """List the credited units in picker display order: schools, then departments grouped by their first school."""
    is_department = F.col("unit_kind") == "department"
    units = credits.select(*UNIT_KEY).distinct()
    directory = units.join(
        org.departments, is_department & (F.col("unit") == F.col("department")), "left"
    ).select(
        *UNIT_KEY,
        F.when(is_department, F.coalesce(F.get("schools", 0), F.lit("Other"))).alias(
            "group_name"
        ),
        format_list("schools").alias("school_or_division"),
    )
    return rank_small_table(
        directory, [is_department, "group_name", "unit"]
    ).withColumnRenamed("rank", "pos")
