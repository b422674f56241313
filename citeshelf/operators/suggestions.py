"""Predict missing labels with a classifier trained on the labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.text import non_empty, words
from citeshelf.operators import citations, journals
from citeshelf.operators.authors import NEEDS_REVIEW
from citeshelf.operators.classifier import (
    hash_feature,
    concat_features,
    hash_features,
    predict,
    total_weight,
)
from citeshelf.operators.joins import lookup_join, union_with_source
from citeshelf.operators.ranking import most_frequent
from citeshelf.sources.scratch import materialize

# Approximate training weight a feature needs before it outweighs the label priors.
SMOOTHING_WEIGHT = 20

# Title words, journal and funders are largely redundant with the topic, so they are down-weighted.
SECONDARY_FEATURE_WEIGHT = 0.2

_PREDICTION_COLUMNS = ["prediction", "confidence", "baseline"]


def _predict(training: DataFrame, targets: DataFrame) -> DataFrame:
    return predict(
        training, targets, floor=SMOOTHING_WEIGHT / max(total_weight(training), 1)
    )


def suggest_departments(
    assignments: DataFrame, works: DataFrame, holdout_from: int
) -> DataFrame:
    """Predict a department for each authorship under `review` from its work's topic, title, journal and funders.

    Authorships with exactly one department provide the labels. Those published before `holdout_from` train the model.
    The rest form the `holdout` set, which is also scored to evaluate the model against a topic-only `baseline`.
    """
    is_labelled = (F.col("status") == "department") & (F.size("departments") == 1)
    role = (
        F.when(~is_labelled, "review")
        .when(F.col("publication_year") < holdout_from, "train")
        .otherwise("holdout")
    )
    authorships = assignments.filter(
        is_labelled | (F.col("status") == NEEDS_REVIEW)
    ).select(
        F.col("work_id").alias("id"),
        "pos",
        role.alias("role"),
        F.get("departments", 0).alias("label"),
    )
    examples = materialize(authorships.join(_build_work_features(works), "id"))
    training = examples.filter("role = 'train'")
    targets = examples.filter("role != 'train'")
    target_works = (
        targets.select("id", "features")
        .distinct()
        .withColumn("label", F.lit(None).cast("string"))
    )
    predictions = _with_topic_baseline(targets, training).join(
        _predict(training, target_works), "id", "left"
    )
    renames = {
        "id": "work_id",
        "label": "known_department",
        "prediction": "suggested_department",
    }
    return predictions.select(
        "id", "pos", "role", "label", *_PREDICTION_COLUMNS
    ).withColumnsRenamed(renames)


def _build_work_features(works: DataFrame) -> DataFrame:
    """Build each work's `features` and `topic`, treating a missing topic as its own category."""
    topic = F.coalesce(F.concat(F.lit("field:"), "topic_field"), F.lit("none"))
    features = concat_features(
        hash_features("topic", F.array(topic), 1.0),
        hash_features("word", words("display_name"), SECONDARY_FEATURE_WEIGHT),
        hash_features(
            "journal", F.array(non_empty("issn_l")), SECONDARY_FEATURE_WEIGHT
        ),
        hash_features("funder", "funder_names", SECONDARY_FEATURE_WEIGHT),
    )
    return works.select("id", topic.alias("topic"), features.alias("features"))


def _with_topic_baseline(targets: DataFrame, training: DataFrame) -> DataFrame:
    """Add `baseline`: the most frequent training label for the topic, falling back to the most frequent overall."""
    top_label = most_frequent("label", "count").alias("baseline")
    per_topic = (
        training.groupBy("topic", "label").count().groupBy("topic").agg(top_label)
    )
    overall = training.groupBy("label").count().agg(top_label).scalar()
    return lookup_join(targets, per_topic, "topic", "left").withColumn(
        "baseline", F.coalesce("baseline", overall)
    )


def infer_journal_subjects(
    works: DataFrame, catalog: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Predict each journal's subject field from its title and the topics of works that appear in or cite it.

    A journal's own `known_field` is excluded from its prediction. The `baseline` is the most frequent citing topic.
    """
    counts_by_side = {
        "published": citations.to_publication_counts(works),
        "cited": citations.citation_tallies(works, catalog, by=["topic_field"]),
    }
    counts = materialize(
        citations.sum_by_journal(
            union_with_source(counts_by_side, "side"), ["side", "topic_field"]
        )
    )
    summary = citations.journal_summary(
        counts.filter("side = 'published'"), counts.filter("side = 'cited'")
    )
    enriched = journals.merge_metadata(summary, metadata).join(
        _build_topic_features(counts), "issn_l", "left"
    )
    features = concat_features(
        F.col("topics"), hash_features("word", words("source_name"), 1.0)
    )
    examples = enriched.select("issn_l", "subject_field", features, "baseline")
    examples = materialize(examples.toDF("id", "label", "features", "baseline"))

    predictions = examples.join(
        _predict(examples.dropna(subset="label"), examples), "id", "left"
    )
    renames = {"id": "issn_l", "label": "known_field", "prediction": "predicted_field"}
    return predictions.select("id", "label", *_PREDICTION_COLUMNS).withColumnsRenamed(
        renames
    )


def _build_topic_features(counts: DataFrame) -> DataFrame:
    """Build one feature per topic and side (published or cited) for each journal.

    Square-root scaling keeps high-volume journals from dominating the model.
    """
    topics = counts.dropna(subset="topic_field").withColumns(
        {
            "count": F.coalesce("works_total", "citations_total"),
            "citing_topic": F.when(F.col("side") == "cited", F.col("topic_field")),
        }
    )
    return topics.groupBy("issn_l").agg(
        F.collect_list(hash_feature(F.sqrt("count"), "side", "topic_field")).alias(
            "topics"
        ),
        most_frequent("citing_topic", "count").alias("baseline"),
    )
