"""Deduplicate the event stream, regardless of how often or how late events are redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchloom.operators.merge import MergeKey, sum_assignments, min_assignments
from watchloom.storage.tables import DailyTable
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches

_EVENT = ("event", "params", "event_ts")


def table(warehouse: Warehouse) -> DailyTable:
    """Return the table of deduplicated events with their first arrival time and delivery count."""
    return DailyTable(
        warehouse, "distinct_events", "event_ts", MergeKey(_EVENT, nulls_match=True)
    )


def start(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that deduplicates events."""
    return batches.start(warehouse, "redeliveries", events, apply, every)


def apply(warehouse: Warehouse, batch: batches.MicroBatch) -> None:
    """Upsert the batch's events, keeping the earliest arrival time and summing delivery counts."""
    deduplicated_events = batch.rows.groupBy(*_EVENT).agg(
        F.min("received_at").alias("first_received_at"),
        F.count("*").alias("deliveries"),
    )
    batch.upsert(
        table(warehouse),
        deduplicated_events,
        min_assignments("first_received_at") | sum_assignments("deliveries"),
    )
