"""Ranks and running totals that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, as_column, typed_literal
from citeshelf.sources.scratch import materialize

TOP_N = 15


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based `rank` as the last column.

    Spark plans this as a partial window group limit, so each task shuffles at most `n` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def rank_small_table(df: DataFrame, sort_keys: Sequence[ColumnOrName]) -> DataFrame:
    """Prepend a `rank` column, ordered by ascending `sort_keys`. Use `with_rank` unless the table is known to be small."""
    collected = df.agg(
        F.sort_array(
            F.collect_list(F.struct(*sort_keys, F.struct("*").alias("row")))
        ).alias("listed")
    )
    return collected.select(F.posexplode("listed.row")).selectExpr(
        "pos + 1 AS rank", "col.*"
    )


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows per group or overall, as the `by` columns, a 1-based `rank`, then the other columns."""
    if by:
        other_columns = [name for name in df.columns if name not in by]
        return top_n_per_group(df, by, order_by, n).select(*by, "rank", *other_columns)
    top_rows = (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    return rank_small_table(top_rows, ["_place"]).drop("_place")


def top_counts(
    df: DataFrame,
    column: ColumnOrName,
    n: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the `n` most frequent non-null values as `rank`, `name` and `count`, breaking ties by name.

    `column` may be a generator such as `explode`. If `weight` is given, sum that column instead of counting rows.
    """
    row_weight = F.lit(1) if weight is None else F.col(weight)
    occurrences = df.select(
        *by, as_column(column).alias("name"), row_weight.alias("weight")
    ).dropna(subset="name")
    counts = occurrences.groupBy(*by, "name").agg(F.sum("weight").alias("count"))
    return top_n(counts, [F.desc("count"), "name"], n, by)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Build an aggregate for the non-null value with the highest count, choosing the smallest value on a tie."""
    return F.min_by(
        value_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)),
    )


def _with_range_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows into sorted partitions of similar size, adding the partition id as `_slice`."""
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", F.spark_partition_id())
    )


def with_rank(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global 1-based `rank`, following the total order given by `order_by`.

    The rank is a row's position in its partition plus the row count of all preceding partitions. The partitions are
    materialized first because range boundaries may change between evaluations.
    """
    partitioned = materialize(
        _with_range_slices(df, order_by).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    first_ranks = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        index: first_rank - first_id
        for (index, first_id, _), first_rank in zip(partition_stats, first_ranks)
    }
    offset_array = typed_literal(
        [offsets.get(index) for index in range(max(offsets, default=0) + 1)],
        "array<bigint>",
    )
    return partitioned.select(
        (F.col("_id") + F.get(offset_array, "_slice")).alias("rank"), *df.columns
    )


def with_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
    ties: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add each row's `rank` within its group, and the `running_total` and `group_total` of `value_col`.

    Row-level windows stay within a range partition; the group-level window sees one row per partition. `ties` holds
    tie-breaker columns whose values are too large to sample for range boundaries.
    """
    partitioned = materialize(_with_range_slices(df, [*by, *order_by]))
    group_window = Window.partitionBy(*by)
    local_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by, *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(group_window.orderBy("_slice")) - F.col(column)

    partition_stats = partitioned.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.sum(value_col).alias("_total")
    )
    offsets = partition_stats.withColumns(
        {
            "_rows": sum_preceding("_rows"),
            "_total": sum_preceding("_total"),
            "group_total": F.sum("_total").over(group_window),
        }
    )
    return partitioned.join(offsets, [*by, "_slice"]).select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(local_window)).alias("rank"),
        (F.col("_total") + F.sum(value_col).over(local_window)).alias("running_total"),
        "group_total",
    )
