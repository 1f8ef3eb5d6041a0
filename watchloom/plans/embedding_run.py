"""Embedding jobs: the hourly embed-and-index run, draining the full backlog, and repairs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.embeddings import backlog, index
from watchloom.embeddings.model import Model
from watchloom.operators.ranking import rank_all
from watchloom.storage.scratch import materialize_with_metrics
from watchloom.storage.warehouse import Warehouse

StopSignal = Callable[[], bool]


def _never_stop() -> bool:
    return False


def embed_next_batch(
    warehouse: Warehouse, objects: DataFrame, model: Model, cap: int = backlog.RUN_CAP
) -> DataFrame:
    """Embed the first ``cap`` backlog objects in URI order and return the appended rows."""
    with warehouse.exclusive(backlog.LOCK):
        return backlog.embed_next(warehouse, objects, model, cap)


def embed_replaced(warehouse: Warehouse, objects: DataFrame, model: Model) -> DataFrame:
    """Re-embed all replaced files, which backlog runs skip, and update the current index with their new vectors.

    Returns the appended rows.
    """
    with warehouse.exclusive(backlog.LOCK):
        embeddings = backlog.table(warehouse)
        appended = backlog.append_run(
            embeddings, backlog.outdated(objects, embeddings), model, is_repair=True
        )
    index.refresh_current(warehouse, objects, embeddings.read())
    return appended


def embed_and_index(
    warehouse: Warehouse,
    objects: DataFrame,
    model: Model,
    cap: int = backlog.RUN_CAP,
    should_stop: StopSignal = _never_stop,
) -> None:
    """Embed the next batch of the backlog and then index it.

    The index records the last embedding run it contains and reads only later runs. If it lags behind the backlog
    runs, a previous call stopped between the two steps, and this call resumes it instead of embedding a new batch.

    Args:
        should_stop: checked between the two steps, so that a shutdown does not have to wait for both.
    """
    with warehouse.exclusive(backlog.LOCK):
        index_table = index.table(warehouse)
        if backlog.last_run(index_table) >= backlog.last_backlog_run(
            backlog.table(warehouse)
        ):
            backlog.embed_next(warehouse, objects, model, cap)
        if not should_stop():
            embeddings = backlog.table(warehouse)
            unindexed = backlog.appended_rows(warehouse, backlog.last_run(index_table))
            index.refresh(
                warehouse, unindexed if index_table.notes else embeddings.read()
            )
            index.table(warehouse).note(backlog.run_note(backlog.last_run(embeddings)))


def drain_backlog(
    warehouse: Warehouse,
    objects: DataFrame,
    model: Model,
    cap: int = backlog.RUN_CAP,
    should_stop: StopSignal = _never_stop,
) -> None:
    """Embed the entire backlog in URI order, appending in batches of ``cap`` objects.

    The backlog is computed and sorted once, so each batch reads only its own slice. A later call picks up any
    remaining objects.

    Args:
        should_stop: checked after each batch.
    """
    with warehouse.exclusive(backlog.LOCK):
        embeddings = backlog.table(warehouse)
        queue = rank_all(backlog.pending(objects, embeddings), [], ["uri"])
        queue, metrics = materialize_with_metrics(
            queue.sortWithinPartitions("rank"), size=F.count("*")
        )
        for offset in range(0, metrics["size"], cap):
            batch = queue.filter(
                F.col("rank").between(offset + 1, offset + cap)
            ).select(*objects.columns)
            backlog.append_run(embeddings, batch, model)
            if should_stop():
                break
