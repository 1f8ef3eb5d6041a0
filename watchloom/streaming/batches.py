"""Exactly-once streaming writes to warehouse tables.

On restart, Spark replays the unfinished batch with the same batch ID. Each table commits its latest batch ID
atomically with the data, so replayed batches can be detected and skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchloom.operators.merge import Assignments
from watchloom.storage.scratch import scratch_scope
from watchloom.storage.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    CommitMetadata,
    Table,
)
from watchloom.storage.warehouse import Warehouse

_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes that skip tables where it is already committed."""

    rows: DataFrame
    number: int

    @property
    def notes(self) -> CommitMetadata:
        """The commit metadata that records this batch's ID."""
        return {_LAST_BATCH_KEY: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether the table still needs this batch. Raise if it is ahead, e.g. after checkpoint loss."""
        last_batch_id = table.notes.get(_LAST_BATCH_KEY, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.name} holds batch {last_batch_id}, but the stream's checkpoint is at {self.number}"
            )
        return last_batch_id < self.number

    def upsert(
        self,
        table: KeyedTable | DailyTable,
        df: DataFrame,
        on_match: Assignments | None = None,
    ) -> None:
        """Upsert rows into the table unless it has already committed this batch."""
        if self.is_new_to(table):
            table.upsert(df, on_match, self.notes)

    def append(self, table: AppendTable, df: DataFrame) -> None:
        """Append rows to the table unless it has already committed this batch."""
        if self.is_new_to(table):
            table.append(df, self.notes)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Warehouse, MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch, resuming from the named warehouse checkpoint.

    Args:
        every: the trigger interval, e.g. ``"15 minutes"``. If omitted, the query processes available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(warehouse, MicroBatch(batch_df, batch_id))

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (warehouse.folder("_streams") / name).path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
        .start()
    )
