"""Each user's latest profile, selected as a complete record from the daily exports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.times import parse_compact_date
from watchloom.operators.merge import MergeKey
from watchloom.operators.ranking import first_per_group
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse

LOOKBACK = timedelta(days=2)

# Ordering columns for deduplicating a user's records. Larger values are newer, and nulls count as oldest.
RECENCY = ("last_updated_date", "shard_date")


def table(warehouse: Warehouse, name: str = "user_facts") -> KeyedTable:
    """Return the user facts table, bucketed and sorted by user for use with ``operators.joins.bucketed_lookup``."""
    return KeyedTable(warehouse, name, MergeKey(("user_id",)))


def build(shards: DataFrame, updated_since: date | None = None) -> DataFrame:
    """Return each user's latest record, optionally limited to records dated ``updated_since`` or later."""
    if updated_since is not None:
        # Valid date strings sort chronologically, and only a filter on the raw string allows file skipping.
        raw_date = F.col("last_updated_date")
        shards = shards.filter(
            (raw_date >= f"{updated_since:%Y%m%d}")
            & parse_compact_date(raw_date).isNotNull()
        )
    return get_latest_records(shards).drop("shard_date")


def refresh(warehouse: Warehouse, shards: DataFrame, as_of: date) -> None:
    """Build the user facts, or upsert the users whose records are dated in the last two days."""
    target = table(warehouse)
    target.upsert(
        build(shards, updated_since=as_of - LOOKBACK if target.exists else None)
    )


def with_parsed_dates(shards: DataFrame) -> DataFrame:
    """Parse ``last_updated_date`` in export rows as a date, setting invalid values to null."""
    return shards.withColumn(
        "last_updated_date", parse_compact_date(F.col("last_updated_date"))
    )


def get_latest_records(shards: DataFrame) -> DataFrame:
    """Return the latest export row for each user, retaining its ``shard_date``."""
    return first_per_group(
        with_parsed_dates(shards), ["user_id"], [F.desc(name) for name in RECENCY]
    )


def select_regions(records: DataFrame) -> DataFrame:
    """Select ``user_id`` and ``region`` from user facts or export rows."""
    return records.select("user_id", "geo.region")
