"""Union and join helpers, including skew-resistant joins and key-based filtering."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from citeshelf.functions.columns import typed_literal
from citeshelf.sources.scratch import materialize

PROBE_FRACTION = 0.01
MIN_PROBE_HITS = 100
SALTS_PER_PARTITION = 4
MAX_BROADCAST_ROWS = 1_000_000
MAX_HASHED_ROWS_PER_TASK = 1_000_000
MAX_PUSHED_KEYS = 1_000

# Split-block Bloom filter: each block has eight longs, and a key sets one bit in each long of one block.
BLOOM_WORDS = 8
BLOOM_KEYS_PER_BLOCK = 32
MAX_BLOOM_BLOCKS = 1_000_000

# Each build task shuffles a nearly full-size partial filter, so use few tasks with many keys each.
BLOOM_KEYS_PER_TASK = 2_000_000


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union the tables by column name, prepending a column with each row's source table name."""
    return union_tables(
        table.select(F.lit(name).alias(source_column), "*")
        for name, table in tables.items()
    )


def combine_metrics(metrics: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_tables(metrics)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def fits_broadcast(row_count: int) -> bool:
    """Return whether `row_count` narrow rows (a key and a few numbers each) can be broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def collect_if_small(table: DataFrame, limit: int) -> list[Row] | None:
    """Collect the table if it has at most `limit` rows, otherwise return None."""
    rows = table.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def _partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shuffled(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Add a join hint to a lookup with unique keys: shuffle hash if its partitions are small, otherwise sort-merge.

    Spark estimates an exploded array at one element per row, so it may broadcast the lookup without the hint.
    """
    return lookup.hint(
        "shuffle_hash"
        if max_rows <= MAX_HASHED_ROWS_PER_TASK * _partitions(lookup)
        else "merge"
    )


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows to estimate key frequencies. The estimate affects only partitioning, not join results."""
    return rows.sample(PROBE_FRACTION, seed=0)


def hot_keys(rows: DataFrame, key: str) -> dict[str, int]:
    """Return the keys that would skew a shuffle partition, mapped to the number of salts each needs."""
    return hot_keys_from_frequencies(
        sample_for_skew(rows.select(key)), key, F.count("*")
    )


def hot_keys_from_frequencies(
    rows: DataFrame, key: str, count: Column
) -> dict[str, int]:
    """Compute `hot_keys` from a sample or precomputed counts. The total salt count bounds the number of hot keys."""
    total_salts = SALTS_PER_PARTITION * _partitions(rows)
    counts = (
        rows.dropna(subset=key)
        .rollup(key)
        .agg(count.alias("count"))
        .filter(F.col("count") >= MIN_PROBE_HITS)
    )
    frequencies = dict(counts.orderBy(F.desc("count")).limit(total_salts + 1).collect())
    total_count = frequencies.pop(None, 0)
    salts_per_key = {
        value: math.ceil(total_salts * count / total_count)
        for value, count in frequencies.items()
    }
    return {value: count for value, count in salts_per_key.items() if count > 1}


def reduce_by_key(
    rows: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    tasks: int,
    hot: Collection[str],
) -> DataFrame:
    """Drop null keys, repartition by key into `tasks` partitions and apply `reduce_fn`.

    A downstream join or bucketed write can reuse that shuffle. Rows with `hot` keys are also pre-aggregated, so
    `reduce_fn` must accept its own output.
    """
    rows = rows.dropna(subset=key)
    if hot:
        is_hot = F.col(key).isin(*hot)
        rows = union_tables([rows.filter(~is_hot), reduce_fn(rows.filter(is_hot))])
    return reduce_fn(rows.repartition(tasks, key))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Mapping[str, int] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join rows to a lookup with unique keys, salting hot keys to spread them across tasks.

    Adaptive query execution cannot split a skewed join whose lookup side was just aggregated on the join key, which
    is the usual case here. Hot keys are therefore salted and their lookup rows replicated once per salt. `how` is
    "inner", "left" or "left_semi". Pass `hot` from `hot_keys` if there is a cheaper table to sample than `rows`.
    `tasks` sets the number of join partitions, which is otherwise left to Spark.
    """

    def join_on(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *keys)
            right = right.repartition(tasks, *keys)
        return left.join(right, list(keys), how)

    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return join_on(rows, lookup, key)
    n_salts = F.when(
        F.col(key).isin(*hot),
        typed_literal(hot, "map<string,int>")[F.col(key).cast("string")],
    ).otherwise(1)
    salted = rows.withColumn("_salt", _salt(rows, n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_on(salted, replicated, key, "_salt").drop("_salt")


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", row_width: int = 1
) -> DataFrame:
    """Materialize the lookup and broadcast it if it is small. Otherwise use a sort-merge join with hot keys salted.

    `row_width` is the size of a lookup row as a multiple of a narrow row (see `fits_broadcast`).
    """
    materialized = materialize(lookup)
    if fits_broadcast(row_width * materialized.count()):
        return rows.join(F.broadcast(materialized), key, how)
    return lookup_join(rows, materialized.hint("merge"), key, how)


def join_prepartitioned(
    rows: DataFrame, lookup: DataFrame, key: str, hot: Mapping[str, int]
) -> DataFrame:
    """Inner join like `lookup_join`, for a lookup already partitioned by its string key, which salting would reshuffle.

    Lookup rows for hot keys are broadcast; `hot_keys_from_frequencies` bounds their number. Input rows with hot keys
    go through the main join under synthetic keys to spread the load, and any accidental matches there are ignored.
    """
    if not hot:
        return rows.join(lookup, key)
    is_hot = F.col(key).isin(*hot)
    packed = lookup.select(key, F.struct(*lookup.drop(key).columns).alias("_found"))
    synthetic_key = F.concat_ws("#", key, _salt(rows, F.lit(max(hot.values()))))
    salted = rows.withColumn("_hot", F.when(is_hot, F.col(key)))
    salted = salted.withColumn(key, F.when(is_hot, synthetic_key).otherwise(F.col(key)))
    hot_lookup = F.broadcast(packed.filter(is_hot).toDF("_hot", "_broadcast"))
    payload = F.when(F.isnull("_hot"), F.col("_found")).otherwise(F.col("_broadcast"))
    joined = (
        salted.join(packed, key, "left")
        .join(hot_lookup, "_hot", "left")
        .filter(payload.isNotNull())
    )
    return joined.withColumns({key: F.coalesce("_hot", key), "_found": payload}).select(
        *rows.columns, "_found.*"
    )


def _salt(rows: DataFrame, parts: Column) -> Column:
    """Compute a salt in [0, `parts`) from each row's values and partition id.

    The partition id spreads out duplicate rows. Row order is not used, so a retried task assigns the same salts.
    """
    atomic_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.when(
        parts > 1, F.pmod(F.hash(F.spark_partition_id(), *atomic_columns), parts)
    ).otherwise(0)


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching the single-column `keys`, to reduce the size of a later shuffle.

    Small key sets are pushed down to the scan to prune buckets and row groups. Larger sets are broadcast, and the
    largest use a Bloom filter. `keys` may have duplicates. It is evaluated twice, so should cost no more than a scan.
    """
    ((key, data_type),), n_keys = keys.dtypes, keys.count()
    if not fits_broadcast(n_keys):
        return _apply_bloom_filter(table, keys, n_keys)
    if n_keys > MAX_PUSHED_KEYS or data_type not in ("string", "bigint"):
        return table.join(F.broadcast(keys), key, "left_semi")
    # Hex encoding round-trips arbitrary bytes and needs no SQL escaping.
    hex_keys = {
        hex_key
        for (hex_key,) in keys.dropna()
        .select(F.hex(F.col(key).cast("string")))
        .collect()
    }
    literals = [
        f"CAST(string(X'{hex_key}') AS {data_type})" for hex_key in sorted(hex_keys)
    ]
    return table.filter(f"`{key}` IN ({', '.join(literals)})" if literals else "false")


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows matching `keys`. They are shuffled only if `prefilter_by_keys` uses a Bloom filter."""
    rows = prefilter_by_keys(table, keys)
    return (
        rows
        if fits_broadcast(keys.count())
        else rows.join(keys.distinct(), keys.columns, "left_semi")
    )


def split_by_keys(table: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the table, without shuffling it, into rows that may match `keys` and rows that definitely do not.

    Rows with equal keys, including nulls, stay together. `keys` has a subset of the table's columns and is
    evaluated twice.
    """
    keys = keys.select(
        *[F.col(name).cast(table.schema[name].dataType) for name in keys.columns]
    )
    n_keys = keys.count()
    return _apply_bloom_filter(table, keys, n_keys), _apply_bloom_filter(
        table, keys, n_keys, "left_anti"
    )


def anti_join_parts(table: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anti-join on `keys`, returning two parts: the Bloom filter's false positives (shuffled) and the rest."""
    candidates, unmatched = split_by_keys(table, keys)
    key = F.struct(*keys.columns)
    return (
        candidates.join(
            keys.select(key.alias("_removed")), key == F.col("_removed"), "left_anti"
        ),
        unmatched,
    )


def _apply_bloom_filter(
    table: DataFrame, keys: DataFrame, n_keys: int, how: str = "left_semi"
) -> DataFrame:
    """Filter the table with a broadcast Bloom filter built from `keys`.

    Implemented here because Spark plans its own runtime filter only for a small build side, and at a fixed size.
    """
    n_blocks = min(n_keys // BLOOM_KEYS_PER_BLOCK + 1, MAX_BLOOM_BLOCKS)
    keys = keys.coalesce(n_keys // BLOOM_KEYS_PER_TASK + 1)
    block = F.pmod(F.hash(*keys.columns), F.lit(n_blocks))
    key_hash = F.xxhash64(*keys.columns)
    positions = [
        F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(BLOOM_WORDS)
    ]
    masks = {
        f"_word{i}": F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for i, pos in enumerate(positions)
    }
    bloom = keys.groupBy(block.alias("_block")).agg(
        *[F.bit_or(mask).alias(word) for word, mask in masks.items()]
    )
    all_bits_set = reduce(
        operator.and_,
        [mask.bitwiseAND(F.col(word)) != 0 for word, mask in masks.items()],
    )
    return table.join(
        F.broadcast(bloom), (block == F.col("_block")) & all_bits_set, how
    )
