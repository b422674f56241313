"""Toxicity scoring based on clauses matched by the abuse grammar. Each score depends only on the document's text."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName
from citeshelf.llm.abuse_grammar import TRIGGERS, Symbol, match_clauses
from citeshelf.llm.abuse_lexicon import (
    BUILT_IN_LEXICON,
    Lexicon,
    classify,
    learn_terms,
    tokenize,
)
from citeshelf.llm.batches import vectorized
from citeshelf.llm.documents import sanitize_text
from citeshelf.sources.scratch import materialize

MAX_LABELLED = 100_000
THRESHOLD = 0.5

# Without labels, an isolated insult is not flagged, but a targeted insult, a threat or multiple insults are.
PRIOR = (-4.0, 2.5, 0.4, 1.0, 0.4)
PRIOR_STRENGTH = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over clause weights. `learnt` holds terms that extend the built-in lexicon."""

    learnt: Lexicon = field(default_factory=dict)
    coefficients: tuple[float, ...] = PRIOR

    def assess(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of `score`, `n_tokens`, matched `n_clauses`, and total `weight` and `doubtful_weight`."""
        schema = "score double, n_tokens long, n_clauses long, weight double, doubtful_weight double"
        return vectorized(self._assess, schema)(sanitize_text(text))

    def _assess(self, texts: pa.Array) -> list:
        tokens, words, word_idx = tokenize(texts)
        symbols = classify(words, {**self.learnt, **BUILT_IN_LEXICON})[word_idx]

        # Skip lines without a trigger: the state machine resets on each line and cannot match without one.
        line_ids = np.cumsum(np.roll(symbols == Symbol.LINE, 1))
        candidate_idx = np.flatnonzero(
            np.isin(line_ids, line_ids[np.isin(symbols, TRIGGERS)], kind="table")
        )
        doc_idx = tokens.owners[candidate_idx]
        n_clauses = np.zeros(len(texts), np.int64)
        weights = {
            Symbol.ABUSE: np.zeros(len(texts)),
            Symbol.DOUBTFUL_ABUSE: np.zeros(len(texts)),
        }
        for end, category, weight in match_clauses(symbols[candidate_idx].tobytes()):
            n_clauses[doc_idx[end]] += 1
            weights[category][doc_idx[end]] += weight
        scores = _sigmoid(
            _build_features(tokens.counts, *weights.values()) @ self.coefficients
        )
        return [scores, tokens.counts, n_clauses, *weights.values()]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit terms and coefficients on a hash-based sample of up to `max_labelled` rows of `labels` (`doc_id`, `toxic`).

    Label rows containing nulls are ignored. Identical texts are deduplicated and treated as toxic if at least half of
    their labels are toxic. Returns the default model if there are no valid labels.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(
        max_labelled
    )
    labelled = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = materialize(
        labelled.groupBy("text").agg((F.avg("toxic") >= 0.5).alias("toxic"))
    )

    model = ToxicityModel(learn_terms(examples))
    scored = (
        examples.select("toxic", model.assess().alias("found"))
        .select("toxic", "found.*")
        .toArrow()
    )
    features = _build_features(
        *(scored[name].to_numpy() for name in ("n_tokens", "weight", "doubtful_weight"))
    )
    return replace(
        model,
        coefficients=_fit_logistic_regression(features, scored["toxic"].to_numpy()),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the `ToxicityModel.assess` fields for each row, without a shuffle.

    Null or empty texts score the same as any text with no matches, and duplicate rows get the same score. Long texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return documents.select("doc_id", model.assess().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows with a toxicity score at or above `threshold`, preserving all columns."""
    return documents.filter(model.assess()["score"] < threshold)


def _build_features(n_tokens: np.ndarray, *weights: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, plus log1p of each total weight and of its rate per 1,000 tokens."""
    log_features = [
        np.log1p(feature)
        for weight in weights
        for feature in (weight, 1000 * weight / n_tokens)
    ]
    return np.column_stack([np.ones(len(n_tokens)), *log_features])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression, L2-regularized towards PRIOR, using Newton's method with backtracking line search."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + PRIOR_STRENGTH / 2 * ((coefficients - PRIOR) ** 2).sum()

    coefficients, step = np.array(PRIOR), np.inf
    while np.abs(step).max() > 1e-6:
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + PRIOR_STRENGTH * (
            coefficients - PRIOR
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + PRIOR_STRENGTH * np.eye(len(PRIOR))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    return tuple(coefficients.round(4).tolist())
