"""Aggregate watches, likes and shares per video in 15-minute tumbling event-time windows.

Lateness is determined from each row's own ``received_at``. Unlike a watermark, this does not depend on other rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchloom.features import activity
from watchloom.operators.merge import MergeKey, sum_assignments
from watchloom.session import run_concurrently
from watchloom.sources.events import interactions, is_late
from watchloom.storage.scratch import materialize
from watchloom.storage.tables import AppendTable, DailyTable
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches

WINDOW = "15 minutes"

_KEY = ("window_start", "video_id")


def table(warehouse: Warehouse) -> DailyTable:
    """Return the table of totals per window and video."""
    return DailyTable(warehouse, "video_windows", "window_start", MergeKey(_KEY))


def late_events_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of late interactions excluded from the window totals."""
    return AppendTable(warehouse, "video_windows_late")


def read(warehouse: Warehouse) -> DataFrame:
    """Read the current interaction counts and mean fraction watched per window and video."""
    return (
        table(warehouse)
        .read()
        .select(*_KEY, *activity.COUNT_COLUMNS, activity.mean_fraction())
    )


def start(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates the window totals and the late events table."""
    valid_events = interactions(events).dropna(subset=["video_id", "event_ts"])
    return batches.start(warehouse, "video_windows", valid_events, apply, every)


def apply(warehouse: Warehouse, batch: batches.MicroBatch) -> None:
    """Merge on-time interactions into the window totals and append late ones to the late events table."""
    events = materialize(batch.rows)
    on_time_events = events.filter(~is_late()).withColumn(
        "window_start", F.window("event_ts", WINDOW)["start"]
    )
    totals = on_time_events.groupBy(*_KEY).agg(*activity.totals())
    run_concurrently(
        warehouse.spark,
        lambda: batch.upsert(
            table(warehouse), totals, sum_assignments(*activity.TOTAL_COLUMNS)
        ),
        lambda: batch.append(late_events_table(warehouse), events.filter(is_late())),
    )
