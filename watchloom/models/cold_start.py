"""Ridge regression that predicts a video's watched fraction from its content embedding alone."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.embeddings.model import EMBEDDING_SIZE
from watchloom.functions.matrices import pack
from watchloom.functions.objects import file_uri
from watchloom.operators.vectors import Moments, map_vectors, moments
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse

# A mean over fewer known viewers is too noisy to use as a label.
MIN_VIEWERS = 5
DEFAULT_PREDICTION = 0.5

# Hold out a quarter of the videos for evaluation, based on the first hex digit of their uri's MD5.
_HELD_OUT_DIGITS = ("0", "1", "2", "3")
_PENALTIES = np.logspace(-2, 3, 21)


class WatchModel(NamedTuple):
    """A linear model over the content embedding."""

    intercept: float
    weights: np.ndarray


def table(warehouse: Warehouse) -> Table:
    """Return the single-row table that stores the model."""
    return Table(warehouse, "cold_start_model")


def with_labels(videos: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag to each ``uri``, and an ``observed_fraction`` label if it has enough viewers."""
    labels = (
        pairs.filter(F.isnotnull("user_id"))
        .groupBy(file_uri(F.col("video_id")).alias("uri"))
        .agg(
            F.when(F.count("*") >= MIN_VIEWERS, F.avg("mean_percentage_watched")).alias(
                "observed_fraction"
            )
        )
    )
    is_held_out = F.substring(F.md5("uri"), 1, 1).isin(*_HELD_OUT_DIGITS)
    return videos.withColumn("held_out", is_held_out).join(
        labels.dropna(), "uri", "left"
    )


def fit(warehouse: Warehouse, examples: DataFrame, width: int = EMBEDDING_SIZE) -> None:
    """Fit and save the model, using the rows from ``with_labels`` that have a label and are not held out."""

    def append_label(matrix: np.ndarray, batch: pa.RecordBatch) -> list[pa.Array]:
        return [pack(np.column_stack([matrix, batch["observed_fraction"]]))]

    training = examples.filter("observed_fraction IS NOT NULL AND NOT held_out").select(
        "vector", "observed_fraction"
    )
    model = _fit_ridge(
        moments(map_vectors(training, append_label, "vector binary"), width + 1)
    )
    row = pa.table({"intercept": [model.intercept], "weights": [model.weights]})
    table(warehouse).replace(warehouse.spark.createDataFrame(row))


def load(warehouse: Warehouse) -> WatchModel:
    """Load the saved model."""
    row = table(warehouse).read().first()
    return WatchModel(row.intercept, np.array(row.weights))


def predict(videos: DataFrame, model: WatchModel) -> DataFrame:
    """Replace each ``vector`` with its ``predicted_fraction``, clipped to [0, 1]."""

    def predict_batch(matrix: np.ndarray, _: pa.RecordBatch) -> list[np.ndarray]:
        return [np.clip((matrix * model.weights).sum(axis=1) + model.intercept, 0, 1)]

    return map_vectors(
        videos, predict_batch, "predicted_fraction double", drop=["vector"]
    )


def _fit_ridge(stats: Moments) -> WatchModel:
    """Regress the last element on the others, selecting the penalty by generalized cross-validation (GCV)."""
    feature_means = stats.mean[:-1]
    label_mean = stats.mean[-1]
    if stats.count < 2:
        return WatchModel(
            float(label_mean) if stats.count else DEFAULT_PREDICTION,
            np.zeros_like(feature_means),
        )
    eigenvalues, eigenvectors = np.linalg.eigh(stats.scatter[:-1, :-1])
    projected_xy = eigenvectors.T @ stats.scatter[-1, :-1]

    def compute_gcv_error(penalty: float) -> float:
        explained = np.sum(
            projected_xy**2 * (eigenvalues + 2 * penalty) / (eigenvalues + penalty) ** 2
        )
        residual_dof = stats.count - 1 - np.sum(eigenvalues / (eigenvalues + penalty))
        return (stats.scatter[-1, -1] - explained) / residual_dof**2

    weights = eigenvectors @ (
        projected_xy / (eigenvalues + min(_PENALTIES, key=compute_gcv_error))
    )
    return WatchModel(float(label_mean - feature_means @ weights), weights)
