"""A sparse multinomial naive Bayes classifier implemented with joins and aggregations.

The model is a table with one row per feature, so neither the vocabulary nor the label set has to fit on one
machine. It stores counts, so an example can be subtracted for leave-one-out prediction. Sums use fixed-point
arithmetic, which makes predictions independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName
from citeshelf.functions.lists import or_empty
from citeshelf.functions.numbers import total
from citeshelf.operators.joins import lookup_join

FIXED_POINT_SCALE = 1_000_000


def _to_fixed_point(value: Column) -> Column:
    return F.rint(value * FIXED_POINT_SCALE).cast("bigint")


def hash_feature(weight: Column | float, *name_parts: ColumnOrName) -> Column:
    """Build a weighted feature identified by a 64-bit hash of `name_parts`."""
    return F.struct(
        F.xxhash64(*name_parts).alias("feature"),
        F.lit(weight).cast("double").alias("weight"),
    )


def hash_features(kind: str, values: ColumnOrName, weight: float) -> Column:
    """Build a hashed feature for each distinct non-null array element."""
    return F.transform(
        F.array_distinct(F.array_compact(values)),
        lambda value: hash_feature(weight, F.lit(kind), value),
    )


def concat_features(*feature_arrays: Column) -> Column:
    """Concatenate feature arrays, adding a zero-weight feature so examples without evidence get the majority label."""
    return F.concat(
        F.array(hash_feature(0.0, F.lit("any"))), *map(or_empty, feature_arrays)
    )


def _example_weight() -> Column:
    """Return the sum of an example's feature weights in fixed point."""
    return F.aggregate(
        "features",
        F.lit(0).cast("bigint"),
        lambda acc, feature: acc + _to_fixed_point(feature["weight"]),
    )


def total_weight(examples: DataFrame) -> float:
    return examples.agg(total(_example_weight())).first()[0] / FIXED_POINT_SCALE


def _fit_model(training: DataFrame) -> DataFrame:
    """Sum each feature's weight (`mass`) per label, with the label's example count and total weight (`volume`)."""
    label_stats = training.groupBy("label").agg(
        F.count("*").alias("examples"), F.sum(_example_weight()).alias("volume")
    )
    return (
        lookup_join(training.select("label", "features"), label_stats, "label")
        .select(
            F.col("label").alias("candidate"),
            "examples",
            "volume",
            F.inline("features"),
        )
        .groupBy("feature", "candidate", "examples", "volume")
        .agg(F.sum(_to_fixed_point(F.col("weight"))).alias("mass"))
        .groupBy("feature")
        .agg(
            F.collect_list(F.struct("candidate", "examples", "volume", "mass")).alias(
                "seen"
            )
        )
    )


def predict(training: DataFrame, targets: DataFrame, floor: float) -> DataFrame:
    """Return `id`, `prediction` and `confidence` for each target, omitting targets with no usable training data.

    `training` has `label` and `features`. `targets` has `id`, `features` and a `label` that is null unless the
    target is itself a training example, in which case it gets a leave-one-out prediction. `floor` is a smoothing
    term: the baseline fraction of a label's weight assumed for every feature. Higher values downweight rare features.
    """
    target_features = targets.withColumn("own_volume", _example_weight()).select(
        "id", "label", "own_volume", F.inline("features")
    )
    is_own_label = F.col("label").eqNullSafe(F.col("candidate")).cast("int")
    own_contributions = {
        "examples": F.lit(1),
        "volume": F.col("own_volume"),
        "mass": _to_fixed_point(F.col("weight")),
    }
    # Both sides grow with the data. Without the hint, Spark may underestimate the exploded side and broadcast it.
    candidate_stats = (
        lookup_join(target_features, _fit_model(training).hint("merge"), "feature")
        .repartition("id")
        .select("*", F.inline("seen"))
        .withColumns(
            {
                name: F.col(name) - is_own_label * value
                for name, value in own_contributions.items()
            }
        )
        .filter("examples > 0")
    )
    log_likelihood = (
        total(
            _to_fixed_point(
                F.col("weight") * F.log1p(F.try_divide("mass", "volume") / floor)
            )
        )
        / FIXED_POINT_SCALE
    )
    ranked = (
        candidate_stats.groupBy("id", "candidate", "examples")
        .agg((-F.log("examples") - log_likelihood).alias("cost"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("cost", "candidate"))).alias("ranked")
        )
    )
    best = F.col("ranked")[0]
    normalizer = F.aggregate(
        "ranked",
        F.lit(0.0),
        lambda acc, candidate: acc + F.exp(best["cost"] - candidate["cost"]),
    )
    return ranked.select(
        "id",
        best["candidate"].alias("prediction"),
        (1 / normalizer).alias("confidence"),
    )


def accuracy(predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute the accuracy of the prediction and `baseline` columns over labeled rows."""

    def compute_accuracy(column: str) -> Column:
        return F.try_divide(
            F.count_if(F.col(column) == F.col(label_col)), F.count(label_col)
        )

    return predictions.agg(
        F.count(label_col).alias("examples"),
        compute_accuracy(prediction_col).alias("accuracy"),
        compute_accuracy("baseline").alias("baseline_accuracy"),
    )
