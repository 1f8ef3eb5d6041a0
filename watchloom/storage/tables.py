"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet folder while reading it, and a failed overwrite loses the existing data. Each write
therefore goes to a new folder and is then committed by publishing a small version file listing the table's folders.
Existing files are never modified or deleted.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.times import ONE_MICROSECOND, epoch_seconds, timestamp
from watchloom.operators.joins import lookup
from watchloom.operators.merge import Assignments, MergeKey, merge
from watchloom.session import empty_dataframe, shuffle_partitions
from watchloom.storage.buckets import read_bucketed, write_bucketed
from watchloom.storage.files import Location
from watchloom.storage.scratch import materialize, materialize_with_metrics
from watchloom.storage.warehouse import Warehouse

CommitMetadata = Mapping[str, Any]

# Number of appended folders that triggers compaction into a single folder.
GATHER_EVERY = 100

# Parquet predicate pushdown does not support TIMESTAMP_NTZ, so mark_column is also stored as epoch seconds.
_MARK_SECONDS = "_mark_seconds"
_BUCKET_BYTES = 256 << 20
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
_GATHERED = "rows-gathered"
_UNDATED = "none"


@dataclasses.dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict[str, Any] | None = None
    folders: Sequence[str] = ()
    buckets: int = 0
    rows_until_compaction: int = 0
    mark: str | None = None
    notes: CommitMetadata = dataclasses.field(default_factory=dict)


class _WriteResult(NamedTuple):
    folder: str
    row_count: int
    mark: str | None


class Table:
    """A table snapshot, pinned to the version this instance loaded or last committed.

    Writes accept ``notes``: job progress metadata that is committed atomically with the data,
    so the two always stay consistent.

    Args:
        mark_column: high-water mark timestamp column. Files are sorted by it so incremental reads skip older rows.
        sort_by: columns to sort by within each file when ``mark_column`` is not set.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        mark_column: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.mark_column = mark_column
        self._sort_by = [_MARK_SECONDS] if mark_column else list(sort_by)
        self._root = warehouse.folder(name)
        version_json = warehouse.latest_version(name)
        self._version = (
            _TableVersion(**json.loads(version_json))
            if version_json
            else _TableVersion()
        )

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self._version.number > 0

    @property
    def notes(self) -> CommitMetadata:
        """The accumulated commit metadata, with the latest value for each key."""
        return self._version.notes

    @property
    def mark(self) -> datetime | None:
        """The high-water mark: the latest timestamp in ``mark_column``, read from metadata without a scan."""
        return (
            datetime.fromisoformat(self._version.mark) if self._version.mark else None
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame remains valid after subsequent writes."""
        return self._stored_rows().select(*self._schema.names)

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read rows with ``mark_column`` at or after ``start_time``, skipping Parquet pages of older rows."""
        recent_df = self._stored_rows().filter(
            F.col(_MARK_SECONDS) >= epoch_seconds(timestamp(start_time))
        )
        return recent_df.filter(
            F.col(self.mark_column) >= timestamp(start_time)
        ).select(*self._schema.names)

    def read_after(self, mark: datetime) -> DataFrame:
        """Read rows with ``mark_column`` strictly after ``mark``; see ``read_since``."""
        return self.read_since(mark + ONE_MICROSECOND)

    def has_rows_after(self, mark: datetime) -> bool:
        """Return whether any row has a ``mark_column`` value after ``mark``."""
        return self.mark is not None and self.mark > mark

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Create or overwrite the table."""
        result = self._write(rows)
        self._publish(rows.schema, notes, folders=[result.folder], mark=result.mark)

    def note(self, notes: CommitMetadata) -> None:
        """Commit metadata without changing the data."""
        self._publish(self._schema, notes)

    def unused_folders(self) -> list[str]:
        """List folders left by older versions and failed writes, which a retention policy may delete between runs."""
        referenced = {folder.partition("/")[0] for folder in self._version.folders}
        return [
            child.path
            for child in self._root.children("rows-*")
            if child.name not in referenced
        ]

    @property
    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(
                f"table {self.name} has not been built in {self.warehouse.path}"
            )
        return StructType.fromJson(self._version.schema)

    @property
    def _stored_schema(self) -> StructType:
        return (
            self._schema.add(_MARK_SECONDS, "long")
            if self.mark_column
            else self._schema
        )

    def _stored_rows(self) -> DataFrame:
        return self._scan(self._version.folders)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        spark = self.warehouse.spark
        schema = self._stored_schema
        if not folders:
            return empty_dataframe(spark, schema)
        paths = (
            folder if _is_external_folder(folder) else (self._root / folder).path
            for folder in folders
        )
        return spark.read.schema(schema).parquet(*paths)

    def _write(
        self, rows: DataFrame, prefix: str = "rows", **options: Any
    ) -> _WriteResult:
        folder = f"{prefix}-{uuid4().hex}"
        observation = Observation()
        metric_exprs = ["count(*) AS row_count"]
        if self.mark_column:
            rows = rows.withColumn(
                _MARK_SECONDS, epoch_seconds(F.col(self.mark_column))
            )
            metric_exprs.append(f"string(max({self.mark_column})) AS mark")
        self._save(
            rows.observe(observation, *map(F.expr, metric_exprs)),
            self._root / folder,
            **options,
        )
        metrics = observation.get
        return _WriteResult(folder, metrics["row_count"], metrics.get("mark"))

    def _save(self, rows: DataFrame, folder: Location, **options: Any) -> None:
        sorted_df = rows.sortWithinPartitions(*self._sort_by) if self._sort_by else rows
        sorted_df.write.parquet(folder.path, **options)

    def _publish(
        self, schema: StructType, notes: CommitMetadata | None, **changes: Any
    ) -> None:
        version = dataclasses.replace(
            self._version,
            number=self._version.number + 1,
            schema=schema.jsonValue(),
            notes={**self.notes, **(notes or {})},
            **changes,
        )
        self.warehouse.publish_version(
            self.name, version.number, json.dumps(dataclasses.asdict(version))
        )
        self._version = version


class AppendTable(Table):
    """An append-only table."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        super().__init__(warehouse, name)

    def adopt(self, path: str, schema: StructType) -> None:
        """Replace the table's contents with a reference to external Parquet files, which are never modified."""
        self._publish(schema, None, folders=[Location(self.warehouse.spark, path).uri])

    def read_added(self) -> DataFrame:
        """Read the table, excluding external files registered with ``adopt``."""
        return self._scan(
            [
                folder
                for folder in self._version.folders
                if not _is_external_folder(folder)
            ]
        )

    def insert_new(
        self, rows: DataFrame, key: str, keys_from: DataFrame | None = None
    ) -> None:
        """Append all rows whose non-null key is not already in the table.

        New keys are computed first. There are usually few enough to avoid shuffling the full rows.

        Args:
            keys_from: a DataFrame that contains every key in ``rows`` and is cheaper to scan.
        """
        if self.exists:
            source_keys = (rows if keys_from is None else keys_from).select(key)
            new_keys = source_keys.distinct().join(
                self.read().select(key).distinct(), key, "left_anti"
            )
            rows = lookup(
                rows, materialize(new_keys), key, "left_semi", skewed_like=source_keys
            )
        self.append(rows)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Append rows and return them as stored. Empty input is committed only if it creates the table."""
        result = self._write(rows)
        folders = list(self._version.folders)
        if result.row_count or not self.exists:
            uncompacted = [
                folder
                for folder in folders
                if not _is_external_folder(folder) and not folder.startswith(_GATHERED)
            ]
            if len(uncompacted) >= GATHER_EVERY:
                folders[-len(uncompacted) :] = [
                    self._write(self._scan(uncompacted), _GATHERED).folder
                ]
            self._publish(rows.schema, notes, folders=[*folders, result.folder])
        return self._scan([result.folder])


class DailyTable(Table):
    """A table partitioned by day on a date or timestamp column, with a separate partition for nulls.

    Partitions can be read and overwritten independently.

    Args:
        key: the merge key for ``upsert``. Must include the date column.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        date_column: str,
        key: MergeKey | None = None,
    ) -> None:
        super().__init__(warehouse, name)
        self.key = key
        self._date_column = date_column

    def read_dates(self, dates: Iterable[date | str]) -> DataFrame:
        """Read the partitions for the given dates or ISO date strings."""
        target_dates = set(map(str, dates))
        return self._scan(
            [
                folder
                for folder in self._version.folders
                if _parse_partition_day(folder) in target_dates
            ]
        )

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Create the table or overwrite all partitions."""
        self._publish(rows.schema, notes, folders=self._write_days(rows))

    def replace_dates(
        self,
        rows: DataFrame,
        dates: Iterable[date | str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given date partitions with the matching ``rows``, clearing partitions that have none."""
        target_dates = set(map(str, dates))
        unchanged_folders = [
            folder
            for folder in self._version.folders
            if _parse_partition_day(folder) not in target_dates
        ]
        self._publish(
            rows.schema,
            notes,
            folders=unchanged_folders
            + self._write_days(rows.filter(self._day.isin(target_dates))),
        )

    def upsert(
        self,
        batch: DataFrame,
        on_match: Assignments | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Merge a batch into the affected date partitions, creating the table if needed; see ``operators.merge``."""
        if not self.exists:
            self.replace(batch, notes)
            return
        batch, metrics = materialize_with_metrics(batch, days=F.collect_set(self._day))
        self.replace_dates(
            merge(self.read_dates(metrics["days"]), batch, self.key, on_match),
            metrics["days"],
            notes,
        )

    @property
    def _day(self) -> Column:
        return F.coalesce(
            F.col(self._date_column).cast("date").cast("string"), F.lit(_UNDATED)
        )

    def _write_days(self, rows: DataFrame) -> list[str]:
        # Unlike repartition, the rebalance hint splits a skewed date partition across multiple tasks.
        rebalanced_df = rows.withColumn("day", self._day).hint(
            "rebalance", F.col("day")
        )
        folder = self._write(rebalanced_df, partitionBy="day").folder
        return [
            f"{folder}/{partition.name}"
            for partition in (self._root / folder).children("day=*")
        ]


class KeyedTable(Table):
    """A bucketed merge-on-read table that uses the same upsert strategy regardless of size.

    Data is stored in a **base** folder and a **delta** folder whose rows supersede those in the base. Both are always
    bucketed by key, so neither upserts nor joins on the key shuffle the base. An upsert rewrites only the delta. Once
    the cumulative number of delta rows written exceeds the base row count, the two are compacted into a new base.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: MergeKey,
        mark_column: str | None = None,
    ) -> None:
        super().__init__(warehouse, name, mark_column, sort_by=key.columns)
        self.key = key

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Create or overwrite the table, increasing the bucket count as the table grows."""
        size_bytes = sum(
            (self._root / folder).size_bytes() for folder in self._version.folders
        )
        buckets = self._version.buckets or shuffle_partitions(self.warehouse.spark)
        buckets = min(
            buckets * (size_bytes // (buckets * _BUCKET_BYTES) + 1), _MAX_BUCKETS
        )
        folder, row_count, mark = self._write_buckets(rows, buckets)
        self._publish(
            rows.schema,
            notes,
            folders=[folder],
            buckets=buckets,
            rows_until_compaction=row_count,
            mark=mark,
        )

    def upsert(
        self,
        batch: DataFrame,
        on_match: Assignments | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Merge a batch (see ``operators.merge``) or create the table. Merging an empty batch commits only metadata."""
        if not self.exists:
            self.replace(batch, notes)
            return
        batch, metrics = materialize_with_metrics(batch, row_count=F.count("*"))
        if not metrics["row_count"]:
            self.note(notes or {})
            return
        if self._version.rows_until_compaction < 0:
            self.replace(self.read())

        base_df, delta_df = self._layers()
        target_df = base_df.join(
            batch, list(self.key.columns), "left_semi"
        ).unionByName(delta_df)
        merged_df = merge(
            target_df.select(*self._schema.names), batch, self.key, on_match
        )
        result = self._write_buckets(merged_df, self._version.buckets)
        version = self._version
        self._publish(
            self._schema,
            notes,
            folders=[version.folders[0], result.folder],
            rows_until_compaction=version.rows_until_compaction - result.row_count,
            mark=max(filter(None, (version.mark, result.mark)), default=None),
        )

    def _stored_rows(self) -> DataFrame:
        if len(self._version.folders) == 1:
            return self._buckets(self._version.folders[0])
        return DataFrame.unionByName(*self._layers())

    def _layers(self) -> tuple[DataFrame, DataFrame]:
        """Return the base rows that have not been superseded, and the delta rows.

        Null-safe joins cannot use bucketing, so with ``nulls_match`` any row with a null in its key goes in the delta.
        """
        key_columns = list(self.key.columns)
        base_df, *delta_dfs = map(self._buckets, self._version.folders)
        needs_null_safe_join = F.expr(
            " OR ".join(f"{name} IS NULL" for name in key_columns)
            if self.key.nulls_match
            else "false"
        )
        if delta_dfs:
            return (
                base_df.filter(~needs_null_safe_join).join(
                    delta_dfs[0], key_columns, "left_anti"
                ),
                delta_dfs[0],
            )
        return base_df.filter(~needs_null_safe_join), base_df.filter(
            needs_null_safe_join
        )

    def _buckets(self, folder: str) -> DataFrame:
        bucket_spec = self._stored_schema, self.key.columns, self._version.buckets
        return read_bucketed(
            self.warehouse.spark, (self._root / folder).uri, *bucket_spec
        )

    def _write_buckets(self, rows: DataFrame, buckets: int) -> _WriteResult:
        return self._write(
            rows.repartition(buckets, *self.key.columns), buckets=buckets
        )

    def _save(self, rows: DataFrame, folder: Location, **options: Any) -> None:
        write_bucketed(
            rows, folder.uri, self.key.columns, sort_by=self._sort_by, **options
        )


def _is_external_folder(folder: str) -> bool:
    return not folder.startswith("rows-")


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]
