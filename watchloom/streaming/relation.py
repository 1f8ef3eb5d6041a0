"""Build the user-video relation from the event stream, including late events that a high-water mark would drop."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchloom.features import relation
from watchloom.operators.merge import MergeKey, sum_assignments, largest
from watchloom.sources.events import interactions
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of totals per user-video pair, including pairs with likes or shares but no watch yet."""
    return KeyedTable(
        warehouse, "streamed_relation", MergeKey(relation.PAIR, nulls_match=True)
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Read the user-video relation for all events processed so far."""
    return relation.from_totals(table(warehouse).read())


def start(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates the user-video totals."""
    return batches.start(warehouse, "relation", interactions(events), apply, every)


def apply(warehouse: Warehouse, batch: batches.MicroBatch) -> None:
    """Aggregate the batch's interactions and merge them into the running totals."""
    totals = batch.rows.groupBy(*relation.PAIR).agg(*relation.pair_totals())
    batch.upsert(
        table(warehouse),
        totals,
        sum_assignments(*relation.SUMMED_TOTALS) | largest(*relation.LARGEST_TOTALS),
    )
