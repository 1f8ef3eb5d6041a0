"""Event log row counts per UTC date and event name."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.operators.merge import MergeKey, new, old
from watchloom.sources.events import (
    event_date,
    filter_event_dates,
    filter_received_before,
    filter_received_since,
)
from watchloom.storage.scratch import materialize
from watchloom.storage.tables import DailyTable, KeyedTable
from watchloom.storage.warehouse import Warehouse

KEY_COLUMNS = ("event_date", "event_name")
INITIAL_DATES = 100


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of counts recorded by each nightly run. Earlier dates are never recomputed."""
    return KeyedTable(warehouse, "event_counts", MergeKey(KEY_COLUMNS))


def corrected_table(warehouse: Warehouse) -> DailyTable:
    """Return the table of counts for all dates, which ``backfill`` corrects for late-arriving events."""
    return DailyTable(warehouse, "corrected_event_counts", "event_date")


def count_events(events: DataFrame) -> DataFrame:
    """Count events per date and name in a batch or streaming DataFrame, excluding rows with a null timestamp."""
    valid_events = events.filter(F.col("event_ts").isNotNull())
    return valid_events.groupBy(event_date(), F.col("event").alias("event_name")).agg(
        F.count("*").alias("event_count")
    )


def build(events: DataFrame, dates: int = INITIAL_DATES) -> DataFrame:
    """Return the counts for the most recent dates that have events."""
    counts = materialize(count_events(events))
    latest_dates = (
        counts.select("event_date")
        .distinct()
        .orderBy(F.desc("event_date"))
        .limit(dates)
    )
    return counts.filter(
        F.col("event_date") >= latest_dates.agg(F.min("event_date")).scalar()
    )


def refresh(warehouse: Warehouse, events: DataFrame, as_of: date) -> None:
    """Upsert the counts for the day before ``as_of``, or build the table if it does not exist.

    A null event name never matches the merge key, so its row is inserted again.
    """
    target = table(warehouse)
    if target.exists:
        target.upsert(
            count_events(filter_event_dates(events, [as_of - timedelta(days=1)]))
        )
    else:
        target.replace(build(events))


def backfill(warehouse: Warehouse, events: DataFrame, since: datetime) -> DataFrame:
    """Recompute every date affected by newly received events and return the counts that changed.

    If the table does not exist, it is first built from the events received before ``since``.
    """
    target = corrected_table(warehouse)
    if not target.exists:
        target.replace(count_events(filter_received_before(events, since)))
    previous_counts = target.read()
    new_events = filter_received_since(events, since)
    affected_dates = [
        row.event_date
        for row in new_events.select(event_date()).dropna().distinct().collect()
    ]
    if affected_dates:
        target.replace_dates(
            count_events(filter_event_dates(events, affected_dates)), affected_dates
        )

    join_condition = MergeKey(KEY_COLUMNS, nulls_match=True).matches()
    joined = (
        target.read()
        .alias("new")
        .join(previous_counts.alias("old"), join_condition, "left")
    )
    return joined.select(
        *map(new, KEY_COLUMNS),
        F.zeroifnull(old("event_count")).alias("old_count"),
        new("event_count").alias("new_count"),
    ).filter(F.col("old_count") != F.col("new_count"))
