"""Aggregate the institution's publications and outgoing citations per journal.

`catalog` is always a table of citable works with one row per id, as returned by `prepare_catalog`. Reference lists
are the largest input and can be heavily skewed by a single highly cited work, so they are either pre-aggregated
per cited work before the catalog join, or joined with hot keys handled separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName
from citeshelf.functions.numbers import ratio_half_even, total
from citeshelf.functions.text import has_text, non_empty
from citeshelf.operators.joins import (
    hot_keys_from_frequencies,
    hot_keys,
    join_prepartitioned,
    lookup_join,
    prefilter_by_keys,
    sample_for_skew,
    shuffled,
    union_tables,
)
from citeshelf.operators.versions import latest
from citeshelf.sources import schemas

WORK_COUNTS = schemas.WORK_COUNTS.names
CITATION_COUNTS = schemas.CITATION_COUNTS.names
ALL_COUNTS = [*WORK_COUNTS, *CITATION_COUNTS]


def is_open() -> Column:
    """Return a work's open-access flag, treating null as false."""
    return F.coalesce("is_oa", F.lit(False))


def works_to_citations_ratio() -> Column:
    return ratio_half_even("works_total", "citations_total", 2).alias(
        "works_to_citations_ratio"
    )


def references(works: DataFrame, *citing_columns: ColumnOrName) -> DataFrame:
    """Explode reference lists into one `cited_id` per entry, including nulls, alongside `citing_columns`."""
    return works.select(
        *citing_columns, F.explode("referenced_works").alias("cited_id")
    )


def cited_ids(works: DataFrame) -> DataFrame:
    """Return the distinct `id` values of all cited works."""
    return references(works).dropna().distinct().toDF("id")


def much_cited(works: DataFrame) -> dict[str, int]:
    """Find the cited ids that `resolve_references` should treat as hot keys. Only sampled works are exploded."""
    return hot_keys_from_frequencies(
        references(sample_for_skew(works)), "cited_id", F.count("*")
    )


def hot_keys_from_counts(tallies: DataFrame) -> dict[str, int]:
    """Find hot keys like `much_cited`, but from stored `citation_tallies` to avoid scanning the works."""
    return hot_keys_from_frequencies(tallies, "cited_id", F.sum("citations_total"))


def catalog_from_counts(tallies: DataFrame) -> DataFrame:
    """Build a catalog from the rows already resolved in stored `citation_tallies`."""
    resolved = tallies.filter("resolved").withColumnsRenamed(
        {"cited_id": "id", "cited_year": "publication_year"}
    )
    return shuffled(resolved, tallies.count())


def prepare_catalog(
    referenced_works: DataFrame, needed: DataFrame | None = None
) -> DataFrame:
    """Return the latest row per citable work, ready to join. Any `id` not in `needed` may be omitted."""
    rows = (
        referenced_works
        if needed is None
        else prefilter_by_keys(referenced_works, needed)
    )
    return shuffled(latest(rows), referenced_works.count())


def _select_cited_columns(catalog: DataFrame) -> DataFrame:
    renames = {"id": "cited_id", "publication_year": "cited_year"}
    return catalog.select(
        "id", "issn_l", "source_name", "publication_year"
    ).withColumnsRenamed(renames)


def filter_with_issn(rows: DataFrame) -> DataFrame:
    """Keep rows that have an ISSN and convert empty titles to null."""
    return rows.filter(has_text("issn_l")).withColumn(
        "source_name", non_empty("source_name")
    )


def resolve_references(
    works: DataFrame,
    catalog: DataFrame,
    *citing_columns: ColumnOrName,
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per reference found in the catalog, with the cited journal and `cited_year`."""
    hot = much_cited(works) if hot is None else hot
    return join_prepartitioned(
        references(works, *citing_columns),
        _select_cited_columns(catalog),
        "cited_id",
        hot,
    )


def citation_edges(works: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the citation graph's edge list: one row per resolved reference, including duplicates."""
    citing_columns = [
        F.col("id").alias("work_id"),
        F.col("publication_year").alias("citing_year"),
        is_open().alias("is_oa"),
    ]
    edges = resolve_references(works, catalog, *citing_columns)
    return edges.select(
        "work_id",
        "citing_year",
        "is_oa",
        "cited_id",
        "issn_l",
        "source_name",
        "cited_year",
    )


def citation_tallies(
    works: DataFrame, catalog: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count citations per cited id and `by`, a list of low-cardinality columns of the citing works.

    Ids missing from the catalog are kept with a null `resolved`, so every reference is accounted for.
    """
    grouped = references(works, *by, "is_oa").groupBy("cited_id", *by)
    counts = grouped.agg(
        F.count("*").alias("citations_total"), F.count_if("is_oa").alias("citations_oa")
    )
    enriched = counts.join(
        _select_cited_columns(catalog).withColumn("resolved", F.lit(True)),
        "cited_id",
        "left",
    )
    return enriched.withColumn(
        "citations_non_oa", F.col("citations_total") - F.col("citations_oa")
    )


def yearly_citation_counts(
    works: DataFrame, catalog: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `citation_tallies` with `citing_year` as an additional grouping key."""
    return citation_tallies(
        works.withColumnRenamed("publication_year", "citing_year"),
        catalog,
        ["citing_year", *by],
    )


def to_publication_counts(works: DataFrame) -> DataFrame:
    """Add 0/1 count columns to each work so they can be summed at any grain."""
    counts = [F.lit(1), is_open(), ~is_open()]
    return works.withColumns(
        {name: count.cast("bigint") for name, count in zip(WORK_COUNTS, counts)}
    )


def sum_by_journal(
    tallies: DataFrame, by: Sequence[str], counts: Sequence[str] = ALL_COUNTS
) -> DataFrame:
    """Sum the counts per ISSN and `by`, using each group's first title in sort order."""
    sums = [F.sum(name).alias(name) for name in counts]
    return (
        filter_with_issn(tallies)
        .groupBy("issn_l", *by)
        .agg(F.min("source_name").alias("source_name"), *sums)
    )


def works_by_journal_year(works: DataFrame) -> DataFrame:
    """Count published works per journal and year, split by open-access status."""
    return sum_by_journal(
        to_publication_counts(works), ["publication_year"], WORK_COUNTS
    )


def citations_by_journal(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up finer-grained citation counts, such as the citation matrix, per journal and `by`."""
    return sum_by_journal(counts, by, CITATION_COUNTS)


def citation_matrix(works: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count citations per cited journal, citing year and cited year, split by the citing work's open-access status."""
    return citations_by_journal(
        yearly_citation_counts(works, catalog), ["citing_year", "cited_year"]
    )


def journal_summary(published: DataFrame, cited: DataFrame) -> DataFrame:
    """Roll up publication and citation counts to one row for every journal in either input.

    The journal title from the institution's own works takes precedence over the title from cited works.
    """
    count_dfs = [
        filter_with_issn(published).select(
            "issn_l", F.col("source_name").alias("published_as"), *WORK_COUNTS
        ),
        filter_with_issn(cited).select(
            "issn_l", F.col("source_name").alias("cited_as"), *CITATION_COUNTS
        ),
    ]
    title = F.coalesce(F.min("published_as"), F.min("cited_as")).alias("source_name")
    sums = [total(name).alias(name) for name in ALL_COUNTS]
    return (
        union_tables(count_dfs)
        .groupBy("issn_l")
        .agg(title, *sums)
        .select("*", works_to_citations_ratio())
    )


def target_slices(summary: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the summary rows for the journals on each target list, deduplicated per `file_name`."""
    target_journals = targets.select("file_name", "issn_l")
    slices = lookup_join(
        target_journals.distinct(),
        summary,
        "issn_l",
        hot=hot_keys(target_journals, "issn_l"),
    )
    return slices.select("file_name", *summary.columns)


def pending_lookups(
    works: DataFrame, catalog: DataFrame, raw_sources: DataFrame
) -> DataFrame:
    """Return the cited works and journals that have no catalog record yet, with their mention counts."""
    kind = F.when(F.col("resolved"), "issn").otherwise("work")
    key = F.when(F.col("resolved"), F.col("issn_l")).otherwise(F.col("cited_id"))
    columns = ["kind", "lookup_key", "mentions"]
    cited = (
        citation_tallies(works, catalog)
        .select(kind, key, "citations_total")
        .toDF(*columns)
    )
    published = works.select(F.lit("issn"), "issn_l", F.lit(1)).toDF(*columns)
    grouped = (
        union_tables([cited, published])
        .filter(has_text("lookup_key"))
        .groupBy("kind", "lookup_key")
    )
    existing_keys = raw_sources.select(
        F.lit("issn").alias("kind"), F.col("issn_l").alias("lookup_key")
    ).distinct()
    return grouped.agg(F.sum("mentions").alias("mentions")).join(
        existing_keys, ["kind", "lookup_key"], "left_anti"
    )
