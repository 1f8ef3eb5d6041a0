"""Deterministic train/holdout splits. Assignment depends only on ``doc_id``, so it is consistent across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.llm.inputs import LABELS


def label_is_held_out() -> Column:
    """Return a predicate for the third of documents whose quality and toxicity labels are reserved for evaluation."""
    return _is_in_fold(1, 3)


def language_is_held_out() -> Column:
    """Return a predicate for the quarter of documents whose language label is reserved for evaluation."""
    return _is_in_fold(2, 4)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return LABELS.read(spark, data_dir).filter(~label_is_held_out())


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
