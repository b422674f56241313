"""Enriching, correcting, consolidating, ranking and searching the journal summary."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named
from citeshelf.functions.lists import LIST_SEPARATOR, format_list
from citeshelf.functions.numbers import total
from citeshelf.functions.text import has_text, non_empty, strip
from citeshelf.operators.citations import ALL_COUNTS, works_to_citations_ratio
from citeshelf.operators.ranking import TOP_N, top_counts, top_n, with_rank
from citeshelf.operators.versions import deduplicate
from citeshelf.sources import schemas

DETAIL_COLUMNS = schemas.JOURNAL_DETAILS.names
PROFILE_COLUMNS = schemas.JOURNAL_PROFILE.names
DEPRECATED_DETAIL_COLUMNS = ["subject_area"]
SEARCH_COLUMNS = ["source_name", "issn_ls", "publishers", *PROFILE_COLUMNS]
SORT_COLUMNS = [
    *SEARCH_COLUMNS,
    "works_total",
    "citations_total",
    "works_to_citations_ratio",
]
PAGE_SIZE = 500


def activity() -> Column:
    """Return the institution's activity in a journal: works published plus citations made."""
    return F.col("works_total") + F.col("citations_total")


def with_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize optional string columns, converting empty values to null and adding missing columns as null."""
    null_string = F.lit(None).cast("string")
    return df.withColumns(
        {
            name: non_empty(name) if name in df.columns else null_string
            for name in columns
        }
    )


def clean_corrections(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Clean a manually maintained lookup: trim whitespace, drop blanks and keep the smallest value per key."""
    trimmed = lookup.select(strip(key).alias(key), strip(value).alias(value))
    return (
        trimmed.filter(has_text(key) & has_text(value))
        .groupBy(key)
        .agg(F.min(value).alias(value))
    )


def first_metadata(metadata: DataFrame) -> DataFrame:
    """Deduplicate metadata by ISSN, keeping the earliest retrieved record and breaking ties by smallest id."""
    return deduplicate(
        metadata.filter(has_text("issn_l")), "issn_l", ["retrieved_at", "id"]
    )


def journal_details(metadata: DataFrame) -> DataFrame:
    """Return each ISSN's publisher, type and subjects, with empty strings converted to null."""
    return with_text_columns(first_metadata(metadata), DETAIL_COLUMNS).select(
        "issn_l", *DETAIL_COLUMNS
    )


def merge_metadata(summary: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join `journal_details`, replacing any columns from an earlier merge. No rows are added or dropped."""
    return summary.drop(*DETAIL_COLUMNS, *DEPRECATED_DETAIL_COLUMNS).join(
        journal_details(metadata), "issn_l", "left"
    )


def apply_title_overrides(summary: DataFrame, title_overrides: DataFrame) -> DataFrame:
    """Apply the manual title overrides and flag the affected rows as `overridden`."""
    joined = summary.join(
        clean_corrections(title_overrides, "issn_l", "title"), "issn_l", "left"
    )
    updates = {
        "source_name": F.coalesce("title", "source_name"),
        "overridden": F.col("title").isNotNull(),
    }
    return joined.withColumns(updates).drop("title")


def title_key(issn_column: str) -> Column:
    """Build the grouping key for a journal's ISSNs: the exact title, falling back to the ISSN if there is none."""
    key_from_title = F.concat(F.lit("title:"), non_empty("source_name"))
    return F.coalesce(
        key_from_title, F.concat(F.lit("issn:"), non_empty(issn_column))
    ).alias("title_key")


def _value_from_most_active(name: str) -> Column:
    candidate = F.struct(-activity(), "issn_l", F.col(name).alias("value"))
    return F.min(F.when(F.col(name).isNotNull(), candidate)).alias(name)


def title_groups(summary: DataFrame) -> DataFrame:
    """Aggregate by `title_key` like `consolidate_by_title`, but without lists, so per-title state has constant size.

    `issn_ls` is truncated after its first entry, which preserves its sort order. `with_issn_lists` completes it.
    """
    members = with_text_columns(summary, ["issn_l", "source_name", *DETAIL_COLUMNS])
    truncated_issns = F.concat(
        F.min("issn_l"), F.when(F.count("issn_l") > 1, LIST_SEPARATOR).otherwise("")
    )
    return members.groupBy(title_key("issn_l"), "source_name").agg(
        truncated_issns.alias("issn_ls"),
        *[
            _value_from_most_active(name)["value"].alias(name)
            for name in PROFILE_COLUMNS
        ],
        F.count("issn_l").alias("n_issns_merged"),
        *[total(name).alias(name) for name in ALL_COUNTS],
    )


def with_issn_lists(titles: DataFrame, summary: DataFrame) -> DataFrame:
    """Populate the full `issn_ls` for each row of `titles` and drop `title_key`."""
    entry = F.struct(*titles.drop("title_key", "issn_ls").columns)
    entries_by_title = titles.groupBy("title_key").agg(
        F.collect_list(entry).alias("entries")
    )
    members = (
        summary.select("issn_l", title_key("issn_l"))
        .join(entries_by_title, "title_key")
        .groupBy("title_key")
    )
    issn_lists = members.agg(
        *named(
            issn_ls=format_list(F.sort_array(F.collect_set("issn_l"))),
            entries=F.first("entries"),
        )
    )
    return issn_lists.select("issn_ls", F.inline("entries")).select(
        *titles.drop("title_key").columns
    )


def title_group_members(titles: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the summary rows that belong to the given subset of its `title_groups`."""
    return (
        summary.select("*", title_key("issn_l"))
        .join(titles, "title_key", "left_semi")
        .drop("title_key")
    )


def consolidate_by_title(summary: DataFrame) -> DataFrame:
    """Aggregate to one row per title, summing counts and listing ISSNs and publishers in ISSN order.

    Type and subjects are each taken independently from the most active ISSN that has a value. Rows are
    pre-aggregated by publisher, so only the two output lists are collected for each title.
    """
    members = with_text_columns(summary, ["issn_l", "source_name", *DETAIL_COLUMNS])
    sums = [total(name).alias(name) for name in ALL_COUNTS]
    per_publisher = members.groupBy(
        title_key("issn_l"), "source_name", "publisher"
    ).agg(
        *named(issns=F.collect_set("issn_l"), first_issn=F.min("issn_l")),
        *map(_value_from_most_active, PROFILE_COLUMNS),
        *sums,
    )
    per_title = per_publisher.groupBy("title_key", "source_name").agg(
        F.array_distinct(F.flatten(F.collect_list("issns"))).alias("issns"),
        F.sort_array(F.collect_list(F.struct("first_issn", "publisher"))).alias("seen"),
        *[F.min(name)["value"].alias(name) for name in PROFILE_COLUMNS],
        *sums,
    )
    return per_title.select(
        "source_name",
        format_list(F.sort_array("issns")).alias("issn_ls"),
        format_list("seen.publisher").alias("publishers"),
        *PROFILE_COLUMNS,
        F.size("issns").cast("bigint").alias("n_issns_merged"),
        *ALL_COUNTS,
        works_to_citations_ratio(),
    )


def to_by_title_schema(summary: DataFrame) -> DataFrame:
    """Conform the per-ISSN summary to the by-title schema, for use before titles are consolidated."""
    renamed = with_text_columns(summary, DETAIL_COLUMNS).withColumnsRenamed(
        {"issn_l": "issn_ls", "publisher": "publishers"}
    )
    columns = [name for name in schemas.SUMMARY_BY_TITLE.names if name != "rank"]
    return renamed.withColumn("n_issns_merged", F.lit(1).cast("bigint")).select(
        *columns
    )


def rank_titles(by_title: DataFrame) -> DataFrame:
    """Rank all journals by works published, then by citations made."""
    order = [
        F.desc("works_total"),
        F.desc("citations_total"),
        F.asc_nulls_last("source_name"),
        "issn_ls",
    ]
    return with_rank(by_title, order)


def filter_journal_sources(by_title: DataFrame) -> DataFrame:
    """Filter out repositories, conferences and series, and add a display `name` for each journal.

    Sources of unknown type are kept.
    """
    normalized = with_text_columns(by_title, ["source_type"])
    journals = normalized.filter(
        F.col("source_type").isNull() | (F.col("source_type") == "journal")
    )
    return journals.withColumn("name", F.coalesce(non_empty("source_name"), "issn_ls"))


def journal_order() -> list[Column]:
    return [F.desc("count"), F.asc("name"), F.asc("issn_ls")]


def top_journals(
    by_title: DataFrame, n: int = TOP_N, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` journals for each `measure`: `published` and `cited`."""
    measures = [
        F.col("works_total").alias("published"),
        F.col("citations_total").alias("cited"),
    ]
    counts = filter_journal_sources(by_title).unpivot(
        [*keep, "issn_ls", "name"], measures, "measure", "count"
    )
    return top_n(counts.filter("count > 0"), journal_order(), n, by=["measure"])


def top_titles(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """Compute `top_journals` from the per-ISSN summary, reading it twice. ISSNs are listed only for the top titles."""
    return with_issn_lists(
        top_journals(title_groups(summary), n, keep=["title_key"]), summary
    )


def top_subjects(by_title: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top `n` subjects per `level` by works published. Citations are excluded, as they would dominate."""
    columns = {level: f"subject_{level}" for level in schemas.SUBJECT_LEVELS}
    levels = [F.col(column).alias(level) for level, column in columns.items()]
    subjects = with_text_columns(by_title, list(columns.values())).unpivot(
        "works_total", levels, "level", "subject"
    )
    return top_counts(subjects, "subject", n, by=["level"], weight="works_total")


def search_text(query: str) -> Column:
    return F.lower(strip(F.lit(query)))


def matches(query: str, columns: Sequence[str] = SEARCH_COLUMNS) -> Column:
    """Return whether any of the columns contains the trimmed query as a literal, case-insensitive substring."""
    search_term = search_text(query)
    return reduce(
        operator.or_,
        [F.lower(name).contains(search_term) for name in columns],
        search_term == "",
    )


def search_journals(
    by_title: DataFrame, queries: Sequence[str], columns: Sequence[str] = SEARCH_COLUMNS
) -> DataFrame:
    """Return one row per `search_text` and matching journal, evaluating all queries in a single scan."""
    matched_queries = F.array(
        *[F.when(matches(query, columns), search_text(query)) for query in queries]
    )
    return by_title.select(
        F.explode(F.array_distinct(F.array_compact(matched_queries))).alias(
            "search_text"
        ),
        "*",
    )


def browse_journals(
    by_title: DataFrame,
    query: str = "",
    sort_by: str = "citations_total",
    descending: bool = True,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page of sorted matches, with each row's position (`pos`) and the `total_matches` count."""
    if sort_by not in SORT_COLUMNS:
        raise ValueError(
            f"Cannot sort by '{sort_by}'. Choose one of {', '.join(SORT_COLUMNS)}."
        )
    sort_key = F.lower(sort_by) if sort_by in SEARCH_COLUMNS else F.col(sort_by)
    matched = by_title.drop("rank").filter(matches(query))
    page = top_n(
        matched,
        [
            sort_key.desc_nulls_last() if descending else sort_key.asc_nulls_last(),
            "issn_ls",
        ],
        limit,
    )
    return page.withColumnRenamed("rank", "pos").withColumn(
        "total_matches", matched.agg(F.count("*")).scalar()
    )
