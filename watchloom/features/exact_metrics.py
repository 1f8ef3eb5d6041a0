"""Incrementally maintained user metrics that always match a full rebuild.

Runs are driven by arrival time, so late events are never missed. Lossless totals are stored per user-video pair,
and metrics are recomputed from those totals for each user whose pairs changed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.features import relation, user_metrics
from watchloom.functions.times import ONE_MICROSECOND
from watchloom.operators.joins import lookup
from watchloom.operators.merge import MergeKey, sum_assignments, largest
from watchloom.sources.events import interactions, filter_received_since
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse

_WATERMARK_KEY = "received_through"


def totals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of totals for every user-video pair with a watch, like or share."""
    key = MergeKey(relation.PAIR, nulls_match=True)
    return KeyedTable(warehouse, "pair_totals", key, mark_column="last_received_at")


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the exact user metrics table."""
    return KeyedTable(
        warehouse, "exact_user_metrics", MergeKey(("user_id",), nulls_match=True)
    )


def refresh(warehouse: Warehouse, events: DataFrame) -> None:
    """Ingest the events received since the last run. ``events`` must be complete up to its latest arrival time.

    The totals and metrics tables each track their own watermark, so a run is idempotent and safe to interrupt.
    """
    with warehouse.exclusive("exact_user_metrics"):
        totals = totals_table(warehouse)
        _upsert_new_events(totals, events)
        _recompute_changed_users(table(warehouse), totals)


def _upsert_new_events(totals: KeyedTable, events: DataFrame) -> None:
    if totals.mark is not None:
        events = filter_received_since(events, totals.mark + ONE_MICROSECOND)
    by_pair = interactions(events).groupBy(*relation.PAIR)
    batch = by_pair.agg(
        *relation.pair_totals(), F.max("received_at").alias(totals.mark_column)
    )
    totals.upsert(
        batch,
        sum_assignments(*relation.SUMMED_TOTALS)
        | largest(*relation.LARGEST_TOTALS, totals.mark_column),
    )


def _recompute_changed_users(metrics: KeyedTable, totals: KeyedTable) -> None:
    pairs = relation.from_totals(totals.read())
    if watermark := metrics.notes.get(_WATERMARK_KEY):
        watermark = datetime.fromisoformat(watermark)
        if not totals.has_rows_after(watermark):
            return
        # Wrap the join key in a struct for null-safe equality, so a null user_id also matches.
        user_key = F.struct("user_id").alias("user")
        changed_users = totals.read_after(watermark).select(user_key).distinct()
        pairs = lookup(pairs.select("*", user_key), changed_users, "user", "left_semi")
    metrics.upsert(
        user_metrics.build(pairs),
        notes={_WATERMARK_KEY: totals.mark and totals.mark.isoformat()},
    )
