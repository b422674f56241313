"""Build the dashboards' JSON documents, each as a single-row DataFrame of nested structs and arrays.

Only top-N lists and short breakdowns are collected into that row, so its size depends on the org chart and not
on the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import struct_of
from citeshelf.operators import journals, publishers, units, works
from citeshelf.operators.joins import combine_metrics, union_tables
from citeshelf.operators.units import UNIT_KEY
from citeshelf.settings import LinkBuilder, YearRange
from citeshelf.sources import schemas

JOURNAL_TABLE = "subscription_summary"
MICROSECONDS_PER_DAY = 86_400_000_000
UNIT_GROUPS = {"school": "schools", "department": "departments"}

# The label and value fields for sections that do not use the default `name` and `count`.
_ENTRY_FIELDS = {"trends": ("year", "count"), "top_cited_works": ("title", "citations")}


def retrieval_timestamps(
    own_works: DataFrame, referenced_works: DataFrame
) -> DataFrame:
    """Return each table's latest retrieval timestamp, and whether both fall on the same UTC day."""
    tables = {
        "works_retrieved_at": own_works,
        "referenced_works_retrieved_at": referenced_works,
    }
    timestamps = combine_metrics(
        [table.agg(F.max("retrieved_at").alias(name)) for name, table in tables.items()]
    )
    works_day, referenced_day = (
        F.floor(F.unix_micros(name) / MICROSECONDS_PER_DAY) for name in tables
    )
    return timestamps.withColumn("same_day", works_day == referenced_day)


def _collect_sections(
    sections: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with each section's rows as an array, sorted by the section's leading columns."""
    entries = union_tables(
        df.select(
            *by,
            F.struct(*[column for column in df.columns if column not in by]).alias(
                name
            ),
        )
        for name, df in sections.items()
    )
    return entries.groupBy(*by).agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in sections]
    )


def _work_sections(
    works_df: DataFrame, links: LinkBuilder, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    return {
        "trends": works.publication_trends(works_df, by),
        "oa_breakdown": works.oa_breakdown(works_df, by=by),
        "top_funders": works.top_funders(works_df, by=by),
        "top_cited_works": works.top_cited_works(works_df, links, by=by),
    }


def _book_sections(
    categorized: DataFrame, links: LinkBuilder, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    return {
        "book_totals": works.book_totals(categorized, by),
        "top_book_series": works.top_book_series(categorized, by),
        "top_cited_books": works.top_cited_books(categorized, links, by),
    }


def _books_struct() -> Column:
    with_series = F.get("book_totals", 0).withField(
        "top_book_series", F.col("top_book_series")
    )
    return with_series.withField("top_cited_books", F.col("top_cited_books")).alias(
        "books"
    )


def _filter_entries(section: str, field: str, value: str) -> Column:
    """Filter an array to the entries whose `field` equals `value`, then drop that field."""
    return F.transform(
        F.filter(section, lambda entry: entry[field] == value),
        lambda entry: entry.dropFields(field),
    )


def overview_document(
    categorized: DataFrame,
    summary: DataFrame,
    by_title: DataFrame,
    publisher_aliases: DataFrame,
    referenced_works: DataFrame,
    links: LinkBuilder,
    generated_at: datetime,
) -> DataFrame:
    """Build the corpus-wide overview. The full journal table is referenced as sidecar files rather than embedded."""
    sections = works.overview_sections(categorized, links)
    timestamps = retrieval_timestamps(sections.pop("retrievals"), referenced_works)
    sections |= {
        "stamps": timestamps,
        "top_publishers": publishers.top_publishers(summary, publisher_aliases),
        "journals": journals.top_journals(by_title),
        "subjects": journals.top_subjects(by_title),
        "other_types": sections["other_types"].select(
            F.negate("count").alias("order"), "*"
        ),
    }
    list_sections = [
        "trends",
        "oa_breakdown",
        "top_funders",
        "top_cited_works",
        "top_publishers",
    ]
    other_total = F.aggregate(
        "other_types.count", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    breakdown = F.transform(
        "other_types",
        lambda row: struct_of(
            type=row["type"], count=row["count"], total=other_total, name=row["type"]
        ),
    )
    other_struct = struct_of(count=other_total, breakdown=breakdown)
    return _collect_sections(sections).select(
        F.lit(generated_at).alias("generated_at"),
        *[F.get("stamps", 0)[name].alias(name) for name in timestamps.columns],
        F.get("stats", 0).alias("stats"),
        *list_sections,
        *[
            _filter_entries("journals", "measure", measure).alias(
                f"top_journals_{measure}"
            )
            for measure in ("published", "cited")
        ],
        *[
            _filter_entries("subjects", "level", level).alias(f"top_subject_{level}s")
            for level in schemas.SUBJECT_LEVELS
        ],
        _books_struct(),
        other_struct.alias("other"),
        F.lit(f"{JOURNAL_TABLE}/").alias(f"{JOURNAL_TABLE}_folder"),
    )


def unit_document(
    credited_works: DataFrame,
    stats: DataFrame,
    directory: DataFrame,
    journal_sections: Mapping[str, DataFrame],
    year_range: YearRange,
    links: LinkBuilder,
    generated_at: datetime,
) -> DataFrame:
    """Build a document with one page per unit, keyed by unit name under `schools` or `departments`."""
    list_sections = _work_sections(
        units.confident_articles(credited_works), links, UNIT_KEY
    ) | dict(journal_sections)
    book_sections = _book_sections(
        units.confident_books(credited_works), links, UNIT_KEY
    )
    detail_sections = {
        "stats": stats,
        "listing": directory.select(*UNIT_KEY, "school_or_division"),
    }
    page = F.struct(
        *[
            F.get("stats", 0)[name].alias(name)
            for name in stats.drop(*UNIT_KEY).columns
        ],
        *list_sections,
        _books_struct(),
        F.get("listing.school_or_division", 0).alias("school_or_division"),
    )

    def collect_pages(kind: str) -> Column:
        entries = F.collect_list(
            F.when(F.col("unit_kind") == kind, F.struct("unit", "page"))
        )
        return F.map_from_entries(F.sort_array(entries))

    return (
        _collect_sections(list_sections | book_sections | detail_sections, UNIT_KEY)
        .select(*UNIT_KEY, page.alias("page"))
        .agg(
            F.lit(year_range.first).alias("window_start_year"),
            F.lit(year_range.last).alias("window_end_year"),
            F.lit(generated_at).alias("generated_at"),
            *[collect_pages(kind).alias(group) for kind, group in UNIT_GROUPS.items()],
        )
    )


def _entry_struct(section: str, pos: Column, name: Column, value: Column) -> Column:
    return struct_of(
        section=F.lit(section), pos=pos, name=name.cast("string"), value=value
    )


def _metric_entries(section: str, paths: Sequence[str]) -> Column:
    names = [F.lit(path.rpartition(".")[2]) for path in paths]
    return F.array(
        *[
            _entry_struct(section, F.lit(i + 1), names[i], F.col(path))
            for i, path in enumerate(paths)
        ]
    )


def _list_entries(section: str) -> Column:
    name_field, value_field = _ENTRY_FIELDS.get(section, ("name", "count"))
    return F.transform(
        section,
        lambda entry, i: _entry_struct(
            section, i + 1, entry[name_field], entry[value_field]
        ),
    )


def _flatten_entries(
    pages: DataFrame, metrics: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    list_entries = [
        _list_entries(name)
        for name, data_type in pages.dtypes
        if data_type.startswith("array")
    ]
    return pages.select(
        *by,
        F.inline(
            F.concat(
                *[_metric_entries(*item) for item in metrics.items()], *list_entries
            )
        ),
    )


def overview_entries(document: DataFrame, journal_table: DataFrame) -> DataFrame:
    """Flatten the overview's metrics into rows of `section`, `pos`, `name` and `value` for validation or comparison."""
    stat_paths = [f"stats.{name}" for name in document.select("stats.*").columns]
    journal_entries = journal_table.select(
        F.lit(JOURNAL_TABLE), "rank", "issn_ls", "works_total"
    )
    return _flatten_entries(
        document,
        {"stats": stat_paths, "books": ["books.count"], "other": ["other.count"]},
    ).union(journal_entries)


def unit_entries(document: DataFrame) -> DataFrame:
    """Flatten each unit's metrics into rows of `section`, `pos`, `name` and `value`."""
    group_columns = [F.col(group).alias(kind) for kind, group in UNIT_GROUPS.items()]
    pages_by_kind = document.unpivot([], group_columns, "unit_kind", "pages")
    pages = pages_by_kind.select(
        "unit_kind", F.explode("pages").alias("unit", "page")
    ).select(*UNIT_KEY, "page.*")
    stat_paths = [name for name, data_type in pages.dtypes if data_type == "bigint"]
    return _flatten_entries(
        pages, {"stats": stat_paths, "books": ["books.count"]}, by=UNIT_KEY
    )
