"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tests.made_up import INPUTS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each input table registered as a view."""
    with duckdb.connect() as connection:
        for source in INPUTS:
            connection.read_parquet(source.path(data_dir)).create_view(source.name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return list(
        zip(
            *(column.to_pylist() for column in run_sql(sql, data_dir).columns),
            strict=True,
        )
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, ignoring row order and float rounding errors."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(df.toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables contain the same rows, in any order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_row_sort_key) for table in (actual, expected)),
        strict=True,
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.600} is not {expected_row!r:.600}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of input (``read``) and shuffle write (``shuffled``) records, populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def _row_sort_key(row: dict | tuple) -> tuple:
    """Build a sort key that compares exact values first, so float rounding errors cannot misalign rows."""
    values = list(row.values() if isinstance(row, dict) else row)
    exact_keys = [(value is not None, _value_sort_key(value)) for value in values]
    return (
        exact_keys,
        [round(value, 6) for value in values if isinstance(value, float)],
        repr(values),
    )


def _value_sort_key(value: Any) -> Any:
    return 0 if isinstance(value, float | list | dict) else value


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _is_close(list(found.values()), list(wanted.values()))
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
