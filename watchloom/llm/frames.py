"""Helpers for running NumPy code on DataFrames and checkpointing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from watchloom.llm import arrays
from watchloom.storage.scratch import scratch_path, scratch_scope

# Bytes of text a task processes at a time, chosen to keep its arrays small enough for the CPU cache.
CHUNK_BYTES = 2 << 20

_STEP_SETTINGS = {
    # Shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process data in chunks, so larger batches would only increase JVM and Python memory usage.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


class BroadcastModel:
    """Broadcast a model of bounded size. Its classes are pickled by value, so executors do not need this package."""

    def __init__(self, spark: SparkSession, model: Any) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self) -> Any:
        """The model, deserialized once per task."""
        return cloudpickle.loads(self._pickled.value)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their first column. An oversized value is kept whole in its own chunk."""
    for batch in batches:
        offsets = arrays.lengths_to_offsets(
            pc.binary_length(batch.column(0)).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right"))
                - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def exclude_names(names: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Return the names that are not in ``reserved``. As in Spark, the comparison is case-insensitive."""
    reserved = {name.lower() for name in reserved}
    return [name for name in names if name.lower() not in reserved]


def carried(names: Iterable[str]) -> Column:
    """Pack passthrough columns into a ``carried`` struct to avoid name collisions with an operator's own columns."""
    names = list(names)
    if not names:
        raise ValueError(
            "keep at least one column, by which to tell the rows of the result apart"
        )
    return F.struct(*map(named, names)).alias("carried")


def unpack_carried_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``carried`` struct into leading columns, dropping fields whose names collide with other columns."""
    output_cols = exclude_names(df.columns, ["carried"])
    keep_cols = exclude_names(df.schema["carried"].dataType.names, output_cols)
    return df.select(
        *(F.col("carried")[name].alias(name) for name in keep_cols), *output_cols
    )


def annotate(
    df: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute new columns chunk by chunk, without a shuffle.

    Args:
        inputs: columns passed to ``compute`` as Arrow arrays. The first must be a string or binary column.
        compute: returns one Arrow or NumPy array for each column of ``schema``, with one value per row.
        keep: columns to pass through. A new column replaces a passthrough column of the same name.
    """
    new_schema = StructType.fromDDL(schema)
    types = [to_arrow_type(field.dataType) for field in new_schema]
    keep_cols = exclude_names(keep, new_schema.names)
    n_inputs = len(inputs)
    input_df = df.select(*inputs, *map(named, keep_cols)).toDF(
        *(f"_{i}" for i in range(n_inputs + len(keep_cols)))
    )
    output_schema = StructType([*input_df.schema.fields[n_inputs:], *new_schema])
    output_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            results = compute(*chunk.columns[:n_inputs])
            columns = [
                pa.array(values).cast(dtype, safe=False)
                for values, dtype in zip(results, types, strict=True)
            ]
            yield pa.record_batch([*chunk.columns[n_inputs:], *columns], output_names)

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *keep_cols, *new_schema.names
    )


@contextmanager
def intermediate_steps(spark: SparkSession) -> Iterator[None]:
    """Open a scratch scope with settings that reduce disk and memory usage. Intermediate data is deleted on exit."""
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope(spark):
            yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_checkpointed(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job with materialized steps, keeping only its final result in the shared checkpoint directory."""
    path = scratch_path(spark, "result")
    with intermediate_steps(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hash of ``key_cols``. Deterministic for any partitioning."""
    unit_hash = F.pmod(F.xxhash64(*key_cols), F.lit(1 << 52)) / (1 << 52)
    # Prefilter so that only rows likely to be in the sample reach the final sort.
    candidates = df.where(unit_hash <= (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(unit_hash).limit(max_rows)
