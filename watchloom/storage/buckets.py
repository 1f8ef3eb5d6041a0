"""Parquet datasets bucketed by a join key, so that joins on that key do not shuffle them.

Spark only supports bucketing through its catalog. Each directory is registered as an external table just long enough
to write it or plan a read; dropping the table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(
    rows: DataFrame, path: str, key: Sequence[str], buckets: int, sort_by: Sequence[str]
) -> None:
    """Write a new sorted, bucketed dataset, with one file per bucket if the input partitioning matches the buckets."""
    writer = rows.write.bucketBy(buckets, *key).sortBy(*sort_by)
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


@lru_cache(maxsize=32)
def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: tuple[str, ...],
    buckets: int,
) -> DataFrame:
    """Read a dataset written by ``write_bucketed``. The data is immutable, so recent read plans are cached."""
    with _temporary_table_name(spark) as table_name:
        layout_ddl = (
            f"CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS LOCATION {path!r}"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {layout_ddl}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"watchloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
