"""Readers for directory-based inputs: dated user exports and object store listings."""

import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.times import parse_compact_date
from watchloom.operators.merge import union_all
from watchloom.session import empty_dataframe, shuffle_partitions
from watchloom.sources.inputs import USER_SHARDS
from watchloom.storage.files import Location, resolve_task_filesystem
from watchloom.storage.scratch import materialize_with_metrics

EXPORT_PREFIX = "users_"
# Each object has a JSON sidecar record, stored at the object's path plus this suffix.
RECORD_SUFFIX = ".record.json"
RECORD_SCHEMA = """
    uri string, version_id bigint, content_type string, updated_at timestamp_ntz,
    metadata array<struct<name: string, value: string>>
"""

_ENTRY_SCHEMA = "path string, file_name string, folder string, size_bytes bigint, modified_micros bigint, is_folder boolean"


def read_user_exports(
    spark: SparkSession, location: str, prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Read all directories named ``prefix`` + yyyymmdd into one DataFrame with the ``USER_SHARDS`` schema.

    ``shard_date`` is parsed from the directory name. Columns missing from older exports are null.
    """
    schema = StructType.fromDDL(USER_SHARDS.schema)
    if not Location(spark, location).has_child(f"{prefix}*"):
        return empty_dataframe(spark, schema)
    exports = spark.read.schema(schema).parquet(f"{location}/{prefix}*")
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return exports.withColumn(
        "shard_date", parse_compact_date(F.substr(folder, F.lit(len(prefix) + 1)))
    )


def list_files(
    spark: SparkSession, location: str, batch_entries: int = 10_000
) -> DataFrame:
    """List files recursively, returning ``path``, ``file_name``, ``folder``, ``size_bytes`` and ``modified_at``.

    No files are opened. Marker and checksum files, whose names start with ``_`` or ``.``, are skipped. Spark's file
    sources would collect the full listing on the driver; here tasks traverse the tree breadth-first and yield
    batches of up to ``batch_entries`` entries.
    """
    root = Location(spark, location).uri

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_task_filesystem(root)
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from map(
                    pa.RecordBatch.from_pylist,
                    batched(
                        _list_entries(filesystem, path or root_path), batch_entries
                    ),
                )

    file_dfs = []
    folders = spark.range(0, 1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        entries, metrics = materialize_with_metrics(
            folders.mapInArrow(list_folders, _ENTRY_SCHEMA),
            folders=F.count_if("is_folder"),
        )
        file_dfs.append(entries.filter("NOT is_folder"))
        if not metrics["folders"]:
            break
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        folders = (
            entries.filter("is_folder")
            .select("path")
            .repartition(num_partitions, "path")
        )
    modified_at = F.timestamp_micros("modified_micros").alias("modified_at")
    return union_all(file_dfs).select(
        "path", "file_name", "folder", "size_bytes", modified_at
    )


def list_objects(spark: SparkSession, location: str) -> DataFrame:
    """List objects with their sidecar record fields and ``stored_bytes``, without reading object contents.

    Records are fetched in parallel even if the store has a flat layout. Missing or malformed records yield nulls.
    """
    root = Location(spark, location).uri

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_task_filesystem(root)
        for batch in batches:
            records = [
                _read_if_present(filesystem, path + RECORD_SUFFIX)
                for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("record", pa.array(records, pa.binary()))

    objects = (
        list_files(spark, location)
        .filter(~F.col("path").endswith(RECORD_SUFFIX))
        .select("path", "size_bytes")
    )
    repartitioned = objects.repartition(shuffle_partitions(spark), "path")
    raw_records = repartitioned.mapInArrow(
        fetch_records, "path string, size_bytes bigint, record binary"
    )
    records = raw_records.withColumn(
        "record", F.from_json(F.col("record").cast("string"), RECORD_SCHEMA)
    )
    return records.select("record.*", F.col("size_bytes").alias("stored_bytes"))


def _read_if_present(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _list_entries(filesystem: fs.FileSystem, folder: str) -> Iterator[dict]:
    for entry in _scan(filesystem, folder):
        if not entry.base_name.startswith(("_", ".")):
            yield {
                "path": entry.path,
                "file_name": entry.base_name,
                "folder": folder.rpartition("/")[2],
                "size_bytes": entry.size or 0,
                "modified_micros": (entry.mtime_ns or 0) // 1000,
                "is_folder": entry.type == fs.FileType.Directory,
            }


def _scan(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield directory entries, lazily on a local file system. For other stores, Arrow only returns full listings."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            file_type, status = (
                fs.FileType.Directory if entry.is_dir() else fs.FileType.File
            ), entry.stat()
            yield fs.FileInfo(
                entry.path, file_type, size=status.st_size, mtime_ns=status.st_mtime_ns
            )
