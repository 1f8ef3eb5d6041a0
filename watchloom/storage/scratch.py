"""Intermediate results stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from watchloom.storage.files import Location, TemporaryLocation

_scope_folder: ContextVar[Location | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when its ``scratch_scope`` or the application exits."""
    folder = _scope_folder.get() or _application_folder(spark, _shared_folder(spark))
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so they do not accumulate in long-running jobs."""
    with TemporaryLocation(
        _application_folder(spark, _shared_folder(spark)), "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, truncating its lineage and giving downstream plans accurate size statistics."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the named aggregate metrics, computed in the same pass.

    Metrics are collected in the write stage, so retried tasks are not double-counted. Use numeric or string metrics:
    Spark returns timestamps and dates in its internal representation.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = scratch_path(spark, "rows")
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), (
        observation.get if metrics else {}
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchloom-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, shared_folder: str) -> Location:
    return TemporaryLocation(Location(spark, shared_folder), "watchloom").until_exit()
