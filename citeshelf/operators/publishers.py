"""Publisher reports and alias resolution. The catalog may list one publisher under several unlinked names.

These reports use the per-ISSN summary, because consolidating titles would hide a change of publisher.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named
from citeshelf.functions.numbers import nullify_zero_year, total
from citeshelf.operators.graphs import find_terminal_nodes
from citeshelf.operators.joins import lookup_join, union_tables
from citeshelf.operators.journals import clean_corrections, with_text_columns
from citeshelf.operators.ranking import TOP_N, top_counts
from citeshelf.operators.versions import deduplicate
from citeshelf.sources.scratch import materialize

_TOTALS = ["n_issns", "works_total", "citations_total"]


def _clean_aliases(publisher_aliases: DataFrame) -> DataFrame:
    return clean_corrections(
        publisher_aliases, "source_publisher", "canonical_publisher"
    ).toDF("publisher", "canonical")


def _filter_with_publisher(df: DataFrame) -> DataFrame:
    return with_text_columns(df, ["publisher"]).dropna(subset="publisher")


def apply_aliases(df: DataFrame, publisher_aliases: DataFrame) -> DataFrame:
    """Map `publisher` to its canonical name without following alias chains. Callers pre-aggregate by publisher."""
    joined = df.join(_clean_aliases(publisher_aliases), "publisher", "left")
    return joined.withColumn("publisher", F.coalesce("canonical", "publisher")).select(
        *df.columns
    )


def top_publishers(
    summary: DataFrame,
    publisher_aliases: DataFrame,
    n: int = TOP_N,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` publishers by works published, across all source types."""
    totals = (
        _filter_with_publisher(summary)
        .groupBy(*by, "publisher")
        .agg(F.sum("works_total").alias("works_total"))
    )
    return top_counts(
        apply_aliases(totals, publisher_aliases),
        "publisher",
        n,
        by,
        weight="works_total",
    )


def publisher_switches(
    summary: DataFrame, works: DataFrame, publisher_aliases: DataFrame
) -> DataFrame:
    """Find titles whose ISSNs belong to different publishers, with the years the institution published under each."""
    year = nullify_zero_year("publication_year")
    year_ranges = works.groupBy("issn_l").agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year")
    )
    issns = (
        _filter_with_publisher(summary)
        .dropna(subset="source_name")
        .join(year_ranges, "issn_l", "left")
    )

    def aggregate_by_publisher(df: DataFrame) -> DataFrame:
        return df.groupBy("source_name", "publisher").agg(
            *[F.sum(name).alias(name) for name in _TOTALS],
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )

    canonicalized = apply_aliases(
        aggregate_by_publisher(issns.withColumn("n_issns", F.lit(1))), publisher_aliases
    )
    periods = materialize(aggregate_by_publisher(canonicalized))
    return lookup_join(
        periods,
        periods.groupBy("source_name").count().filter("count > 1"),
        "source_name",
        "left_semi",
    )


def publisher_group_totals(
    summary: DataFrame, publisher_aliases: DataFrame
) -> DataFrame:
    """Aggregate totals by ultimate `owner`, resolving publisher aliases transitively."""
    sums = [F.sum(name).alias(name) for name in _TOTALS]
    publishers = (
        _filter_with_publisher(summary)
        .withColumn("n_issns", F.lit(1))
        .groupBy("publisher")
        .agg(*sums)
    )
    owners = find_terminal_nodes(
        _clean_aliases(publisher_aliases).toDF("node", "next")
    ).toDF("publisher", "owner")
    joined = publishers.join(owners, "publisher", "left")
    return joined.groupBy(F.coalesce("owner", "publisher").alias("owner")).agg(
        F.count("*").alias("n_publishers"), *sums
    )


def works_with_charges(works: DataFrame, raw_works: DataFrame) -> DataFrame:
    """Return the latest journal, year and open access flag of every stored or raw work, with its `charge`.

    Stored works have no charge, so it comes from the latest raw record that lists one for the same journal, or is null.
    Ties on `retrieved_at` are broken by higher charge, then open access, then later publication year.
    """
    stored = works.select("id", "retrieved_at", "issn_l", "is_oa", "publication_year")
    fields = [
        "primary_location.source.issn_l",
        "open_access.is_oa",
        F.col("apc_list.value_usd").alias("charge"),
    ]
    versions = union_tables(
        [stored, raw_works.select("id", "retrieved_at", "publication_year", *fields)]
    )
    timestamped_charge = F.when(
        F.col("charge").isNotNull(), F.struct("retrieved_at", "charge")
    )
    per_journal = versions.groupBy("id", "issn_l").agg(
        F.max(F.struct("retrieved_at", "charge", "is_oa", "publication_year")).alias(
            "latest"
        ),
        F.max(timestamped_charge)["charge"].alias("charge"),
    )
    current = deduplicate(per_journal, "id", [F.desc("latest"), F.desc("issn_l")])
    return current.select(
        "id", "issn_l", "latest.publication_year", "latest.is_oa", "charge"
    )


def publisher_charge_totals(
    work_charges: DataFrame, details: DataFrame, publisher_aliases: DataFrame
) -> DataFrame:
    """Aggregate the open access rows of `works_with_charges` by publisher (null if unknown) and year.

    Of the `n_open_works`, `n_charged` have a positive list price, summed in `charges_usd`, and `n_unknown` have no
    price in any record. `details` must have one row per ISSN. List prices do not reflect discounts or who paid.
    """
    count_columns = ["n_open_works", "n_charged", "n_unknown"]
    sums = named(
        **{name: F.sum(name) for name in count_columns},
        charges_usd=F.sum("charges_usd").cast("decimal(28,2)"),
    )
    per_issn = (
        work_charges.filter("is_oa")
        .groupBy("issn_l", F.col("publication_year").alias("year"))
        .agg(
            F.count("*").alias("n_open_works"),
            F.count_if(F.col("charge") > 0).alias("n_charged"),
            F.count_if(F.col("charge").isNull()).alias("n_unknown"),
            total("charge", F.col("charge") > 0).alias("charges_usd"),
        )
    )
    per_publisher = (
        per_issn.join(details, "issn_l", "left").groupBy("publisher", "year").agg(*sums)
    )
    return (
        apply_aliases(per_publisher, publisher_aliases)
        .groupBy("publisher", "year")
        .agg(*sums)
    )
