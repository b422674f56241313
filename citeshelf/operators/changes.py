"""Incremental updates to stored works and journal totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.numbers import total
from citeshelf.functions.text import has_text
from citeshelf.operators.citations import prepare_catalog, references
from citeshelf.operators.joins import prefilter_by_keys, union_tables
from citeshelf.operators.records import flatten_works, has_home_author
from citeshelf.operators.versions import deduplicate_wide_rows, latest
from citeshelf.sources import schemas
from citeshelf.sources.scratch import materialize

_TOTALS = ["works_total", "citations_total"]


def merge_page_works(works: DataFrame, page_works: DataFrame) -> DataFrame:
    """Merge both inputs, keeping the latest row per id. Ties prefer page rows over stored rows, then later positions.

    Rows retain `page_id` and `pos`, so tie-breaking is independent of the order in which pages are merged.
    """
    order = [F.desc("retrieved_at"), F.desc_nulls_last("page_id"), F.desc("pos")]
    return deduplicate_wide_rows(union_tables([works, page_works]), "id", order).select(
        *schemas.CORPUS.names
    )


def extract_incoming_works(raw_works: DataFrame, home_ids: Sequence[str]) -> DataFrame:
    """Flatten the records that have a home-institution author and return the latest row per id."""
    return latest(
        flatten_works(raw_works.filter(has_home_author(home_ids)), home_ids)
    ).select(*schemas.WORKS.names)


def work_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows that are new (`inserted`) or strictly newer than the stored row (`updated`).

    Updates include the previous journal and references so that they can be subtracted from the totals.
    """
    incoming = materialize(incoming)
    previous_columns = [
        F.col(name).alias(f"previous_{name}")
        for name in ("retrieved_at", "issn_l", "referenced_works")
    ]
    joined = incoming.join(
        prefilter_by_keys(stored, incoming.select("id")).select(
            "id", *previous_columns
        ),
        "id",
        "left",
    )
    is_insert = F.col("previous_retrieved_at").isNull()
    is_update = F.col("retrieved_at") > F.col("previous_retrieved_at")
    changed = joined.filter(is_insert | is_update).withColumn(
        "action", F.when(is_insert, "inserted").otherwise("updated")
    )
    return changed.select(*schemas.WORK_CHANGES.names)


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changes into the stored works by id. The operation is idempotent."""
    return stored.join(changes.select("id"), "id", "left_anti").unionByName(
        changes.select(*stored.columns)
    )


def journal_totals(works: DataFrame, referenced_works: DataFrame) -> DataFrame:
    """Compute `works_total` and `citations_total` per journal."""
    signed_works = works.withColumn("sign", F.lit(1))
    return _journal_total_deltas(
        signed_works, _citation_deltas(signed_works), prepare_catalog(referenced_works)
    )


def journal_total_changes(changes: DataFrame, referenced_works: DataFrame) -> DataFrame:
    """Compute `journal_totals` deltas from `work_changes`. Unchanged references cancel out before the catalog join."""
    added = changes.select("issn_l", "referenced_works", F.lit(1).alias("sign"))
    removed = changes.select("previous_issn_l", "previous_referenced_works", F.lit(-1))
    signed_works = added.union(removed)
    citation_deltas = materialize(
        _citation_deltas(signed_works).filter("citations_total != 0")
    )
    return _journal_total_deltas(
        signed_works,
        citation_deltas,
        prepare_catalog(referenced_works, needed=citation_deltas.select("id")),
    )


def _citation_deltas(signed_works: DataFrame) -> DataFrame:
    return (
        references(signed_works, "sign")
        .groupBy(F.col("cited_id").alias("id"))
        .agg(F.sum("sign").alias("citations_total"))
    )


def _journal_total_deltas(
    signed_works: DataFrame, citation_deltas: DataFrame, catalog: DataFrame
) -> DataFrame:
    cited = citation_deltas.join(catalog, "id").select("issn_l", "citations_total")
    return add_totals(
        signed_works.select("issn_l", F.col("sign").alias("works_total")), cited
    )


def add_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Sum both inputs per journal, dropping journals whose totals are all zero."""
    combined = union_tables([totals, deltas]).filter(has_text("issn_l"))
    sums = combined.groupBy("issn_l").agg(
        *[total(name).alias(name) for name in _TOTALS]
    )
    return sums.filter("works_total != 0 OR citations_total != 0")


def diff_journal_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return journals whose totals differ between two versions, treating missing totals as 0."""
    old = before.select("issn_l", *_TOTALS).toDF(
        "issn_l", "works_before", "citations_before"
    )
    new = after.select("issn_l", *_TOTALS).toDF(
        "issn_l", "works_after", "citations_after"
    )
    joined = old.join(new, "issn_l", "full").fillna(0)
    changed = joined.filter(
        "works_before != works_after OR citations_before != citations_after"
    )
    return changed.select(
        "issn_l", "works_before", "works_after", "citations_before", "citations_after"
    )
