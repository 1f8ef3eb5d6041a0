"""Generate embeddings for objects as they appear in the object store listing."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchloom.embeddings import backlog
from watchloom.embeddings.model import Model
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches


def start(
    warehouse: Warehouse, objects: DataFrame, model: Model, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that appends new embeddings to ``embeddings.backlog.table``."""
    return batches.start(
        warehouse, "embedding", objects, partial(apply, model=model), every
    )


def apply(warehouse: Warehouse, batch: batches.MicroBatch, model: Model) -> None:
    """Embed the batch's objects, skipping those already in the table so that replays are idempotent."""
    with warehouse.exclusive(backlog.LOCK):
        embeddings_table = backlog.table(warehouse)
        backlog.append_run(
            embeddings_table, backlog.pending(batch.rows, embeddings_table), model
        )
