"""Compute incremental updates to derived tables from changes to the works.

A delta is a table of rows with a `sign`: -1 for a delete and 1 for an insert. Counts are stored at a grain at which
a row can be retracted exactly, so summing the deltas gives the same result as a full recompute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import named
from citeshelf.functions.numbers import total
from citeshelf.functions.text import has_text, non_empty
from citeshelf.operators import authors, citations, units
from citeshelf.operators.joins import prefilter_by_keys, reduce_by_key, union_tables
from citeshelf.operators.org_chart import OrgChart
from citeshelf.operators.versions import latest
from citeshelf.operators.works import is_article
from citeshelf.settings import YearRange
from citeshelf.sources import schemas

# The catalog columns of a cited work that the counts depend on.
CATALOG_LOOKUP_COLUMNS = ["id", "issn_l", "source_name", "publication_year"]


def with_sign(rows: DataFrame, sign: int = 1) -> DataFrame:
    return rows.withColumn("sign", F.lit(sign))


def net_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the net changes to `columns`, dropping deletes and inserts that cancel out."""
    return (
        changes.groupBy(*columns).agg(F.sum("sign").alias("sign")).filter("sign != 0")
    )


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta that transforms `before` into `after`."""
    return net_changes(
        union_tables([with_sign(before, -1), with_sign(after)]), before.columns
    )


def negate_counts(counts: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Negate the count columns to produce retraction rows."""
    return counts.withColumns({name: -F.col(name) for name in count_columns})


def revised_answers(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the delta that syncs stored cited works with a catalog. A newer retrieval time alone is not a change."""

    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        row_struct = F.struct(*stored.columns)
        return df.select(
            "id",
            F.struct(*CATALOG_LOOKUP_COLUMNS).alias(f"{side}_answer"),
            row_struct.alias(side),
        )

    changed = (
        pack_rows(stored, "old")
        .join(pack_rows(catalog, "new"), "id", "left")
        .filter("NOT old_answer <=> new_answer")
    )
    signed_rows = changed.select(
        F.stack(F.lit(2), "old", F.lit(-1), "new", F.lit(1)).alias("row", "sign")
    )
    return signed_rows.dropna(subset="row").select("row.*", "sign")


def find_conflicting_catalog_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored cited works whose lookup columns differ from the latest `incoming` row for their id.

    Only these rows can have changed. Some may not have, as a late-arriving row can be older than the stored one.
    """
    latest_values = latest(incoming).select(
        "id", F.struct(*CATALOG_LOOKUP_COLUMNS).alias("said")
    )
    return (
        stored.join(latest_values, "id")
        .filter(~F.struct(*CATALOG_LOOKUP_COLUMNS).eqNullSafe(F.col("said")))
        .select(*stored.columns)
    )


def explode_references_to(works: DataFrame, ids: DataFrame) -> DataFrame:
    """Explode works into one signed row per reference to any of `ids`, each holding only that reference.

    References are prefiltered on the map side to avoid shuffling the ones that do not match.
    """
    references = citations.references(works, *works.drop("referenced_works").columns)
    target_ids = ids.toDF("cited_id")
    matched = prefilter_by_keys(references, target_ids).join(
        target_ids, "cited_id", "left_semi"
    )
    return with_sign(
        matched.withColumn("referenced_works", F.array("cited_id")).drop("cited_id")
    )


def _sum_by_access(count_columns: Sequence[str]) -> list[Column]:
    conditions = [None, citations.is_open(), ~citations.is_open()]
    return [
        total("sign", condition).alias(name)
        for name, condition in zip(count_columns, conditions)
    ]


def publication_counts(works: DataFrame) -> DataFrame:
    """Aggregate signed works into publication count deltas per journal, year and title."""
    return works.groupBy("issn_l", "publication_year", "source_name").agg(
        *_sum_by_access(citations.WORK_COUNTS)
    )


def citation_count_deltas(works: DataFrame) -> DataFrame:
    """Aggregate signed works into citation deltas per cited `id` and `citing_year`. Unchanged references cancel out."""
    references = citations.references(works, "publication_year", "is_oa", "sign")
    grouped = references.groupBy(*named(id="cited_id", citing_year="publication_year"))
    return grouped.agg(*_sum_by_access(citations.CITATION_COUNTS)).filter(
        "citations_total != 0 OR citations_oa != 0"
    )


def full_citation_counts(works: DataFrame, tasks: int) -> DataFrame:
    """Count total and open access citations per cited `id` and `citing_year`.

    The result is partitioned like a catalog with one bucket per task.
    """

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("id", "citing_year").agg(
            *[F.sum(name).alias(name) for name in increments]
        )

    increments = {
        "citations_total": F.lit(1),
        "citations_oa": citations.is_open().cast("int"),
    }
    references = citations.references(
        works, *named(citing_year="publication_year", **increments)
    )
    return reduce_by_key(
        references.withColumnRenamed("cited_id", "id"),
        "id",
        sum_counts,
        tasks,
        citations.much_cited(works),
    )


def placeholder_key() -> Column:
    """Build the placeholder `issn_l` that keys the counts of a cited `id` until its journal is known."""
    return F.concat(F.lit("?"), "id").alias("issn_l")


def looked_up(citation_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich counts per cited `id` with the journal, its title and the `cited_year`.

    Ids missing from the catalog are kept as `pending`, so they can be resolved later without a recount.
    """
    lookup = catalog.select(
        "id",
        "issn_l",
        "source_name",
        *named(cited_year="publication_year", pending=F.lit(False)),
    )
    enriched = citation_counts.join(lookup, "id", "left").fillna({"pending": True})
    return enriched.withColumn(
        "issn_l", F.when(F.col("pending"), placeholder_key()).otherwise(F.col("issn_l"))
    )


def restore_cited_ids(pending: DataFrame) -> DataFrame:
    """Restore the cited `id` of each pending row from its placeholder key."""
    return pending.withColumn("id", F.substr("issn_l", F.lit(2)))


def sum_by_title(
    counts: DataFrame, by: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Sum counts per journal, title and `by`, dropping groups whose sums are all zero."""
    grouped = citations.filter_with_issn(counts).groupBy("issn_l", "source_name", *by)
    return grouped.agg(*[F.sum(name).alias(name) for name in count_columns]).filter(
        F.greatest(*map(F.abs, count_columns)) > 0
    )


def sum_with_totals(
    counts: DataFrame, by: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return `sum_by_title` plus `is_total` rows that roll up across titles. Existing totals are dropped.

    A total is labelled with the minimum title. A minimum cannot be retracted, but the per-title counts let the next
    title replace a deleted one. Both aggregations share one shuffle, in which `by` reduces the skew from highly cited
    journals. Counts with a `zone` have already been shuffled.
    """
    detail_rows = (
        counts.filter("is_total IS NOT TRUE")
        if "is_total" in counts.columns
        else counts
    )
    detail_rows, by = (
        (detail_rows, [*by, "zone"])
        if "zone" in detail_rows.columns
        else (detail_rows.repartition("issn_l", *by), by)
    )
    expanded = sum_by_title(detail_rows, by, count_columns).withColumn(
        "is_total", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    expanded = expanded.withColumn(
        "title", F.when(~F.col("is_total"), F.col("source_name"))
    )
    return citations.sum_by_journal(
        expanded, [*by, "is_total", "title"], count_columns
    ).drop("title")


def owner() -> Column:
    """Return the key that an authorship's assignment depends on: its author id, falling back to its work id."""
    return F.coalesce(non_empty("author_id"), "work_id").alias("owner")


def assign_authorships(
    classified: DataFrame,
    author_overrides: DataFrame,
    org: OrgChart,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run `authors.assign_units`, saving each authorship's own text match in `own` to avoid matching it again."""
    with_evidence = classified.withColumn("own", F.struct(*schemas.OWN_EVIDENCE.names))
    return authors.assign_units(
        with_evidence, author_overrides, org, keep=["own", *keep], wide=True
    ).select("*", owner())


def strip_assignments(authorships: DataFrame) -> DataFrame:
    """Recover the input rows of `assign_authorships` from its output."""
    return authorships.select(
        *authorships.drop("own", "owner", *schemas.OWN_EVIDENCE.names).columns, "own.*"
    )


def reassignment_changes(
    existing: DataFrame, incoming: DataFrame, author_overrides: DataFrame, org: OrgChart
) -> DataFrame:
    """Return the delta from rerunning `assign_authorships` on existing and newly classified authorships.

    Most assignments do not change, so each existing row carries its previous assignment and is compared in place.
    """
    assignment_columns = ["status", "departments", "schools"]
    assignment = F.struct(*assignment_columns)
    rows = union_tables(
        [strip_assignments(existing.withColumn("former", assignment)), incoming]
    )
    changed = assign_authorships(rows, author_overrides, org, keep=["former"]).filter(
        ~assignment.eqNullSafe(F.col("former"))
    )
    old_and_new = F.stack(F.lit(2), "former", F.lit(-1), assignment, F.lit(1)).alias(
        "verdict", "sign"
    )
    signed_rows = changed.select(
        *existing.drop(*assignment_columns).columns, old_and_new
    ).dropna(subset="verdict")
    return signed_rows.select("*", "verdict.*").select(*existing.columns, "sign")


def credit_count_deltas(
    authorships: DataFrame, year_range: YearRange, colleges: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Convert signed assignments into deltas to each credit's `reasons` and `confident_reasons` counts."""
    confident_delta = F.when(
        F.col("status") != authors.SHARED_APPOINTMENT, F.col("sign")
    ).otherwise(0)
    reasons = units.credit_reasons(authorships, year_range, colleges, keep=["sign"])
    return reasons.select(
        "work_id",
        *units.UNIT_KEY,
        *named(reasons="sign", confident_reasons=confident_delta),
    )


def summed_credits(counts: DataFrame) -> DataFrame:
    """Sum `credit_count_deltas` per work and unit and derive the `credit`, dropping groups whose sums are all zero."""
    sums = counts.groupBy("work_id", *units.UNIT_KEY)
    sums = sums.agg(
        *named(reasons=F.sum("reasons"), confident_reasons=F.sum("confident_reasons"))
    )
    credit = F.when(F.col("confident_reasons") > 0, "confident").otherwise("footnote")
    return sums.filter("reasons != 0 OR confident_reasons != 0").withColumn(
        "credit", credit
    )


def unit_citation_deltas(credits: DataFrame, works: DataFrame) -> DataFrame:
    """Aggregate signed works into a citation delta, `times`, per cited `id` and array of signed `credits`."""
    credit_list = F.sort_array(
        F.collect_list(
            F.struct(
                *units.UNIT_KEY, "credit", F.col("sign").cast("long").alias("sign")
            )
        )
    )
    articles = units.credited_works(
        credits.groupBy("work_id").agg(credit_list.alias("credits")),
        works.filter(is_article()),
    )
    references = citations.references(articles, "credits", "sign")
    return (
        references.groupBy(*named(id="cited_id"), "credits")
        .agg(F.sum("sign").alias("times"))
        .filter("times != 0")
    )


def counts_per_credit(citation_deltas: DataFrame) -> DataFrame:
    """Explode the output of `unit_citation_deltas` into a `count` delta for each unit and `credit`."""
    exploded = citation_deltas.select(
        *citation_deltas.drop("credits").columns, F.inline("credits")
    )
    return exploded.withColumn("count", F.col("times") * F.col("sign")).drop(
        "times", "sign"
    )


def summed_unit_citations(counts: DataFrame) -> DataFrame:
    """Sum `count` per journal, unit and credit, dropping groups that sum to zero."""
    grouped = counts.filter(has_text("issn_l")).groupBy(
        "issn_l", "pending", *units.UNIT_KEY, "credit"
    )
    return grouped.agg(F.sum("count").alias("count")).filter("count != 0")


def to_change_log(
    changes: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return a pipe-delimited `row_key`, `values_before` and `values_after` per changed row. A missing side is null."""

    def concat_columns(names: Sequence[str]) -> Column:
        return F.array_join(
            F.array(*[F.col(name).cast("string") for name in names]), "|", ""
        )

    serialized = changes.select(
        *named(row_key=concat_columns(key), text=concat_columns(value_columns)), "sign"
    ).repartition("row_key")
    conditions = {"values_before": F.col("sign") < 0, "values_after": F.col("sign") > 0}
    grouped = net_changes(serialized, ["row_key", "text"]).groupBy("row_key")
    return grouped.agg(
        *[
            F.max(F.when(condition, F.col("text"))).alias(name)
            for name, condition in conditions.items()
        ]
    )
