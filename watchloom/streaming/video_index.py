"""Build a video index with one row per segment from the embedding stream, including late-arriving segments."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchloom.embeddings import index
from watchloom.operators.merge import (
    MergeKey,
    new,
    old,
    ordering_key,
    conditional_assignments,
)
from watchloom.operators.ranking import first_per_group
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches

SEGMENT_KEY = ("uri", "start_sec")
# Deduplication keeps the first row per segment when sorted by these columns (ascending, nulls first).
PRECEDENCE_COLUMNS = ("embedded_at", "post_id", "canister_id")


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of indexed segments with their embeddings and post IDs."""
    return KeyedTable(
        warehouse, "streamed_video_index", MergeKey(SEGMENT_KEY, nulls_match=True)
    )


def start(
    warehouse: Warehouse, embeddings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates the video index."""
    return batches.start(
        warehouse,
        "video_index",
        index.entries(embeddings, "start_sec", "embedded_at"),
        apply,
        every,
    )


def apply(warehouse: Warehouse, batch: batches.MicroBatch) -> None:
    """Deduplicate and upsert the batch, keeping the earliest entry for each segment."""
    earliest_entries = first_per_group(batch.rows, SEGMENT_KEY, PRECEDENCE_COLUMNS)
    is_earlier = ordering_key(new, PRECEDENCE_COLUMNS) < ordering_key(
        old, PRECEDENCE_COLUMNS
    )
    batch.upsert(
        table(warehouse),
        earliest_entries,
        conditional_assignments(is_earlier, earliest_entries.columns),
    )
