"""Machine learning suggestions for manual review."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from citeshelf.operators import classifier, identities, suggestions
from citeshelf.plans.corpus import open_corpus
from citeshelf.sources.scratch import materialize

log = logging.getLogger(__name__)


def _evaluate_predictions(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Log model and baseline accuracy, and return the predictions without the `baseline` column."""
    predictions = materialize(predictions)
    example_count, accuracy, baseline = classifier.accuracy(
        predictions, label_col, prediction_col
    ).first()
    if example_count:
        log.info(
            "Accuracy of %s on %d unseen labels: %.3f (baseline: %.3f).",
            prediction_col,
            example_count,
            accuracy,
            baseline,
        )
    else:
        log.warning(
            "There are no labels to measure the accuracy of %s on.", prediction_col
        )
    return predictions.drop("baseline")


def suggest_departments(
    spark: SparkSession, data_dir: str, holdout_from: int = 2024
) -> DataFrame:
    """Suggest a department for each authorship that needs review, and evaluate on a holdout of recent years."""
    corpus = open_corpus(spark, data_dir)
    predictions = suggestions.suggest_departments(
        corpus.assignments, corpus.current_works, holdout_from
    )
    return _evaluate_predictions(
        predictions, "known_department", "suggested_department"
    )


def infer_journal_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the subject field of every journal, including unlabeled ones, from its related works."""
    corpus = open_corpus(spark, data_dir)
    predictions = suggestions.infer_journal_subjects(
        corpus.works, corpus.catalog, corpus.metadata
    )
    return _evaluate_predictions(predictions, "known_field", "predicted_field")


def split_merged_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate author IDs that appear to cover multiple people by splitting their works per person."""
    corpus = open_corpus(spark, data_dir)
    return identities.split_merged_authors(
        corpus.assignments, corpus.current_works, corpus.catalog
    )
