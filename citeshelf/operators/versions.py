"""Deduplicate records that were retrieved more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName
from citeshelf.operators.joins import fits_broadcast, split_by_keys
from citeshelf.operators.ranking import top_n_per_group
from citeshelf.sources.scratch import materialize

VERSION_KEY = ["id", "retrieved_at"]


def deduplicate(
    rows: DataFrame, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. Each task shuffles at most one row per key, however many duplicates it reads."""
    return top_n_per_group(rows, [key], order_by, 1).drop("rank")


def deduplicate_wide_rows(
    rows: DataFrame, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate wide, stored rows that will be repartitioned anyway, shuffling only rows with duplicate keys."""
    duplicate_rows, unique_rows = split_by_keys(
        rows, materialize(rows.groupBy(key).count().filter("count > 1").select(key))
    )
    return unique_rows.unionByName(deduplicate(duplicate_rows, key, order_by))


def latest(rows: DataFrame) -> DataFrame:
    """Return the most recently retrieved row for each id."""
    return deduplicate(rows, "id", [F.desc("retrieved_at")])


def filter_latest(rows: DataFrame, condition: Column) -> DataFrame:
    """Return the latest rows that satisfy `condition`, pushing the predicate down to the scan.

    A non-matching row may supersede a matching one, so a second scan reads only the id and timestamp of every row.
    """
    latest_timestamps = rows.groupBy("id").agg(F.max("retrieved_at").alias("_newest"))
    # Use >= because an equality would make the timestamp a join key and shuffle both sides again.
    latest_rows = (
        latest(rows.filter(condition))
        .join(latest_timestamps, "id")
        .filter("retrieved_at >= _newest")
    )
    return latest_rows.select(*rows.columns)


def top_n_latest(
    rows: DataFrame, candidates: DataFrame, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the full rows for the top `n` `candidates`, which must be a subset of the latest rows.

    Ranking reads only the columns it needs, so that only the selected rows are shuffled at full width.
    """
    top_keys = candidates.orderBy(*order_by).limit(n).select(*VERSION_KEY)
    if fits_broadcast(n):
        return latest(rows.join(F.broadcast(top_keys), VERSION_KEY, "left_semi"))
    return latest(rows).join(top_keys.select("id"), "id")
