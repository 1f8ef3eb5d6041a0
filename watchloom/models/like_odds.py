"""Predict the probability that a user likes a video on first watch, from historical user and video statistics."""

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.features import relation
from watchloom.features.relation import PAIR, has_both_ids
from watchloom.operators.joins import lookup
from watchloom.session import run_concurrently
from watchloom.storage.scratch import materialize, materialize_with_metrics

# Smooth each user's or video's rate by adding this many pseudo-observations at the global mean.
_PRIOR_ROWS = 10
_PENALTY = 0.002
# With fewer positive or negative examples than this, the fit is too noisy, so predict the global rate instead.
_MIN_EXAMPLES = 10


class OutcomeHistory(NamedTuple):
    """The global mean of each outcome, and its sums per ``user_id`` and per ``video_id``."""

    means: dict[str, float]
    sums: dict[str, DataFrame]


class LikeModel(NamedTuple):
    """A logistic regression on features derived from the outcome history."""

    history: OutcomeHistory
    intercept: float
    coefficients: list[float]


def fit(pairs: DataFrame) -> LikeModel:
    """Fit the model on relation rows, using leave-one-out features to match how unseen pairs are scored."""
    outcomes = relation.outcome_columns()
    examples = pairs.filter(has_both_ids()).select(
        *PAIR, *(value.alias(name) for name, value in outcomes.items())
    )
    totals = {name: F.zeroifnull(F.sum(name)) for name in outcomes}
    examples, metrics = materialize_with_metrics(examples, rows=F.count("*"), **totals)

    def sum_outcomes_by(key: str) -> DataFrame:
        sums = F.struct(
            F.count("*").alias("rows"),
            *(total.alias(name) for name, total in totals.items()),
        )
        return materialize(examples.groupBy(key).agg(sums.alias(f"{key}_sums")))

    sums = run_concurrently(
        pairs.sparkSession, *(lambda key=key: sum_outcomes_by(key) for key in PAIR)
    )
    means = {name: (metrics[name] + 1) / (metrics["rows"] + 2) for name in outcomes}
    history = OutcomeHistory(means, dict(zip(PAIR, sums, strict=True)))
    if min(metrics["like"], metrics["rows"] - metrics["like"]) < _MIN_EXAMPLES:
        return LikeModel(history, math.log(means["like"] / (1 - means["like"])), [])

    features = F.array(_build_features(history, leave_row_out=True)).alias("features")
    training = materialize(
        _with_history_sums(examples, history).select("like", features)
    )
    estimator = LogisticRegression(labelCol="like", regParam=_PENALTY, tol=1e-4)
    model = estimator.fit(
        training.withColumn("features", array_to_vector(F.col("features")))
    )
    return LikeModel(history, model.intercept, model.coefficients.toArray().tolist())


def predict(pairs: DataFrame, model: LikeModel) -> DataFrame:
    """Add ``like_probability`` to each (``user_id``, ``video_id``) pair. Unseen ids fall back to the global means."""
    features = _build_features(model.history, leave_row_out=False)
    terms = [
        weight * features[index] for index, weight in enumerate(model.coefficients)
    ]
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return _with_history_sums(pairs, model.history).select(
        *pairs.columns, probability.alias("like_probability")
    )


def _with_history_sums(pairs: DataFrame, history: OutcomeHistory) -> DataFrame:
    joined = pairs
    for key, sums in history.sums.items():
        joined = lookup(joined, sums, key, skewed_like=pairs)
    return joined


def _build_features(history: OutcomeHistory, leave_row_out: bool) -> list[Column]:
    """Build the user and video features: log odds of a like, log odds of a share, and mean watched fraction."""
    features = []
    for key in history.sums:
        row_count = F.zeroifnull(f"{key}_sums.rows") - int(leave_row_out)
        for outcome, mean in history.means.items():
            total = F.zeroifnull(f"{key}_sums.{outcome}") - (
                F.col(outcome) if leave_row_out else 0
            )
            rate = (total + _PRIOR_ROWS * mean) / (row_count + _PRIOR_ROWS)
            features.append(
                rate if outcome == "watch_percentage" else F.log(rate / (1 - rate))
            )
    return features
