"""Reports on flattened works. Pass `by` to compute them per group, for example per organizational unit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named, struct_of
from citeshelf.functions.lists import or_empty
from citeshelf.functions.numbers import coalesce_zero, ratio_half_even, total
from citeshelf.functions.text import first_non_empty, has_text, non_empty, strip
from citeshelf.operators.citations import is_open
from citeshelf.operators.joins import lookup_join, collect_if_small, union_with_source
from citeshelf.operators.ranking import TOP_N, top_n_per_group, top_counts, top_n
from citeshelf.operators.versions import VERSION_KEY, filter_latest
from citeshelf.settings import LinkBuilder
from citeshelf.sources.scratch import materialize

# Book chapters count as articles because they are more like articles than standalone books.
ARTICLE_TYPES = ("article", "review", "book-chapter")
TOP_STATUSES = 10
TOP_WORKS = 20
MAX_INLINE_SOURCES = 1_000

# Columns required by the book reports.
BOOK_COLUMNS = [
    *VERSION_KEY,
    "category",
    "display_name",
    "publication_year",
    "source_name",
    "is_oa",
    "cited_by_count",
]


def is_article() -> Column:
    return F.col("type").isin(*ARTICLE_TYPES)


def title() -> Column:
    return first_non_empty("display_name", default="Untitled")


def _listing_columns(links: LinkBuilder) -> list[Column]:
    return [
        F.col("id"),
        title().alias("title"),
        F.col("publication_year").alias("year"),
        is_open().alias("is_oa"),
        F.col("cited_by_count").alias("citations"),
        F.replace("id", F.lit(links.id_prefix), F.lit(links.page_prefix)).alias("url"),
    ]


def _per_work(amount: Column, works: Column) -> Column:
    return coalesce_zero(ratio_half_even(amount, works, 1))


def _headline_metrics(
    count: Column, open_works: Column, received: Column, journals: Column
) -> list[Column]:
    return [
        count.alias("total_works"),
        open_works.alias("oa_works"),
        _per_work(100 * open_works, count).alias("oa_pct"),
        received.alias("total_citations_received"),
        _per_work(received, count).alias("avg_citations_per_work"),
        journals.alias("distinct_journals_published_in"),
    ]


def _book_metrics(count: Column, oa_count: Column) -> list[Column]:
    return [
        count.alias("count"),
        oa_count.alias("oa_count"),
        _per_work(100 * oa_count, count).alias("oa_pct"),
    ]


def _status() -> Column:
    return F.coalesce("oa_status", F.lit("closed"))


def overview_stats(works: DataFrame) -> DataFrame:
    """Return the headline metrics as one row. Null citation counts are treated as zero in the average."""
    return works.agg(
        *_headline_metrics(
            F.count("*"),
            F.count_if("is_oa"),
            total("cited_by_count"),
            F.count_distinct("issn_l"),
        )
    )


def publication_trends(works: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count works per year. Years with no works are omitted."""
    return (
        works.dropna(subset="publication_year")
        .groupBy(*by, F.col("publication_year").alias("year"))
        .count()
    )


def oa_breakdown(
    works: DataFrame, n: int = TOP_STATUSES, by: Sequence[str] = ()
) -> DataFrame:
    """Count works per open-access status, treating a null status as closed."""
    return top_counts(works, _status(), n, by)


def top_funders(works: DataFrame, n: int = TOP_N, by: Sequence[str] = ()) -> DataFrame:
    """Rank funders by mention count. A funder listed twice on a work counts twice."""
    return top_counts(works, F.explode("funder_names"), n, by)


def top_topic_fields(works: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rank research fields by work count, using each work's topic rather than its journal's."""
    return top_counts(works, "topic_field", n)


def top_cited_works(
    works: DataFrame, links: LinkBuilder, n: int = TOP_WORKS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most cited works, formatted for display."""
    listing = works.dropna(subset="cited_by_count").select(
        *by, *_listing_columns(links), "retrieved_at"
    )
    return top_n(
        listing, [F.desc("citations"), "id", F.desc("retrieved_at")], n, by
    ).drop("retrieved_at")


def published_between(
    works: DataFrame, start: date, end: date, links: LinkBuilder
) -> DataFrame:
    """List works whose latest version has a publication date between `start` and `end`, inclusive."""
    if start > end:
        raise ValueError(f"The period starts ({start}) after it ends ({end}).")
    in_period = filter_latest(works, F.col("publication_date").between(start, end))
    return in_period.select(
        *_listing_columns(links), "publication_date", "type", "issn_l", "source_name"
    )


def with_category(works: DataFrame, excluded_book_sources: DataFrame) -> DataFrame:
    """Add a `category` column: `article`, `book` or `other`.

    Self-deposit sites let anyone label any upload as a book, so books from those sources count as `other`.
    A small exclusion list is inlined with `isin`; a large one is joined.
    """
    excluded_sources = excluded_book_sources.select(
        strip("source_name").alias("_site")
    ).filter(has_text("_site"))
    book_source = F.when(F.col("type") == "book", strip("source_name"))
    excluded_rows = collect_if_small(excluded_sources, MAX_INLINE_SOURCES)
    if excluded_rows is None:
        with_join_key = works.withColumn("_site", F.coalesce(book_source, F.lit("")))
        flagged = lookup_join(
            with_join_key,
            excluded_sources.distinct().withColumn("_excluded", F.lit(True)),
            "_site",
            "left",
        )
    else:
        flagged = works.withColumn(
            "_excluded", book_source.isin(sorted({name for (name,) in excluded_rows}))
        )
    is_book = (F.col("type") == "book") & ~F.col("_excluded").eqNullSafe(True)
    category = F.when(is_article(), "article").when(is_book, "book").otherwise("other")
    return flagged.select(*works.columns, category.alias("category"))


def book_totals(categorized: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `count`, `oa_count` and `oa_pct` for books. Groups with no books get zeros."""
    is_book = F.col("category") == "book"
    return categorized.groupBy(*by).agg(
        *_book_metrics(F.count_if(is_book), F.count_if(is_book & F.col("is_oa")))
    )


def top_book_series(categorized: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return top_counts(
        categorized.filter("category = 'book'"), non_empty("source_name"), TOP_N, by
    )


def top_cited_books(
    categorized: DataFrame, links: LinkBuilder, by: Sequence[str] = ()
) -> DataFrame:
    return top_cited_works(categorized.filter("category = 'book'"), links, by=by)


def unpivot_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot metric columns into rows of `rank`, `name` and `value`, ranked in column order."""
    metric_names = [name for name in metrics.columns if name not in by]
    entries = [
        struct_of(rank=F.lit(rank), name=F.lit(name), value=F.col(name).cast("double"))
        for rank, name in enumerate(metric_names, start=1)
    ]
    return metrics.select(*by, F.inline(F.array(*entries)))


def books_summary(
    categorized: DataFrame, links: LinkBuilder, by: Sequence[str] = ()
) -> DataFrame:
    """Union book totals, top series and most cited books into one table, labeled by `section`."""
    sections = {
        "stats": unpivot_metrics(book_totals(categorized, by), by),
        "series": top_book_series(categorized, by).withColumnRenamed("count", "value"),
        "cited": top_cited_books(categorized, links, by).withColumnsRenamed(
            {"title": "name", "citations": "value"}
        ),
    }
    return union_with_source(sections, "section").select(
        *by, "section", "rank", "name", "year", "url", "value"
    )


def other_work_types(categorized: DataFrame) -> DataFrame:
    """Count works in the `other` category per type, with the overall `total` on every row."""
    counts = categorized.filter("category = 'other'").groupBy("type").count()
    return counts.withColumn("total", counts.agg(F.sum("count")).scalar())


def _facet_totals(categorized: DataFrame) -> DataFrame:
    """Aggregate works by `facet` and `name` for every dimension in the overview."""

    def build_facet(label: str, name: Column) -> Column:
        return struct_of(facet=F.lit(label), name=name.cast("string"))

    category = F.col("category")
    scalar_facets = F.array(
        build_facet("category", category),
        build_facet("year", F.col("publication_year")),
        build_facet("status", _status()),
        build_facet("journal", F.col("issn_l")),
        F.when(category == "book", build_facet("series", non_empty("source_name"))),
        F.when(category == "other", build_facet("other_type", F.col("type"))),
    )
    funder_facets = F.transform(
        or_empty("funder_names"), lambda name: build_facet("funder", name)
    )
    facets = categorized.select(
        F.inline(F.concat(scalar_facets, funder_facets)),
        "is_oa",
        "cited_by_count",
        "retrieved_at",
    )
    agg_exprs = named(
        count=F.count("*"),
        open_works=F.count_if("is_oa"),
        received=total("cited_by_count"),
    )
    return (
        facets.dropna(subset="facet")
        .groupBy("facet", "name")
        .agg(*agg_exprs, F.max("retrieved_at").alias("latest"))
    )


def overview_sections(
    categorized: DataFrame, links: LinkBuilder
) -> dict[str, DataFrame]:
    """Build the corpus-wide overview reports in two passes: one for all counts, one for the most cited works."""
    totals = materialize(_facet_totals(categorized))
    most_cited_first = [F.desc("cited_by_count"), "id", F.desc("retrieved_at")]
    top_per_category = materialize(
        top_n_per_group(
            categorized.select(*BOOK_COLUMNS), ["category"], most_cited_first, TOP_WORKS
        )
    )

    def filter_facet(label: str) -> DataFrame:
        return totals.filter(F.col("facet") == label)

    is_category_facet = F.col("facet") == "category"
    is_book_category = is_category_facet & (F.col("name") == "book")
    journal_count = F.count(F.when(F.col("facet") == "journal", F.col("name")))
    sums = [
        total(name, is_category_facet) for name in ("count", "open_works", "received")
    ]
    return {
        "trends": filter_facet("year")
        .dropna(subset="name")
        .select(F.col("name").cast("int").alias("year"), "count"),
        "oa_breakdown": top_counts(
            filter_facet("status"), "name", TOP_STATUSES, weight="count"
        ),
        "top_funders": top_counts(
            filter_facet("funder"), "name", TOP_N, weight="count"
        ),
        "top_cited_works": top_cited_works(top_per_category, links),
        "stats": totals.agg(*_headline_metrics(*sums, journal_count)),
        "book_totals": totals.agg(
            *_book_metrics(
                total("count", is_book_category), total("open_works", is_book_category)
            )
        ),
        "top_book_series": top_counts(
            filter_facet("series"), "name", TOP_N, weight="count"
        ),
        "top_cited_books": top_cited_books(top_per_category, links),
        "other_types": filter_facet("other_type").select(
            F.col("name").alias("type"), "count"
        ),
        "retrievals": filter_facet("category").select(
            F.col("latest").alias("retrieved_at")
        ),
    }
