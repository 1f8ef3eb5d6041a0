"""Build user facts from the stream of daily exports. An older record never overwrites a newer one."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchloom.features import user_facts
from watchloom.operators.merge import new, old, ordering_key, conditional_assignments
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each user's latest record, including ``shard_date`` for comparison with incoming records."""
    return user_facts.table(warehouse, "streamed_user_facts")


def read(warehouse: Warehouse) -> DataFrame:
    """Read the user facts for all exports processed so far."""
    return table(warehouse).read().drop("shard_date")


def start(
    warehouse: Warehouse, shards: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates the user facts table."""
    return batches.start(warehouse, "user_facts", shards, apply, every)


def apply(warehouse: Warehouse, batch: batches.MicroBatch) -> None:
    """Upsert each user's latest record in the batch, overwriting only older records."""
    latest_records = user_facts.get_latest_records(batch.rows)
    is_newer = ordering_key(new, user_facts.RECENCY) > ordering_key(
        old, user_facts.RECENCY
    )
    batch.upsert(
        table(warehouse),
        latest_records,
        conditional_assignments(is_newer, latest_records.columns),
    )
