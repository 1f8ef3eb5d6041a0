"""Streaming daily counts per event name. Late events update the count for their event date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchloom.features.event_counts import KEY_COLUMNS, count_events
from watchloom.operators.merge import MergeKey
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the daily event counts table."""
    return KeyedTable(
        warehouse, "streamed_event_counts", MergeKey(KEY_COLUMNS, nulls_match=True)
    )


def start(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming aggregation. The running counts are small enough to keep in Spark's state store."""
    return batches.start(warehouse, "event_counts", count_events(events), apply, every)


def apply(warehouse: Warehouse, batch: batches.MicroBatch) -> None:
    """Upsert the updated counts.

    Replayed batches are not skipped because Spark only commits its state when the batch is consumed. Upserting the
    same counts is idempotent.
    """
    table(warehouse).upsert(batch.rows)
