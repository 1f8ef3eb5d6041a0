"""Refresh the five feature tables on each micro-batch of the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchloom.features import relation
from watchloom.functions.times import timestamp
from watchloom.plans.feature_refresh import refresh_features
from watchloom.sources.events import INTERACTION_EVENTS
from watchloom.storage.tables import AppendTable
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches


def report_table(warehouse: Warehouse) -> AppendTable:
    """Return the per-batch metrics table: total watch, like and share rows, and rows dropped by the high-water mark."""
    return AppendTable(warehouse, "feature_refresh_batches")


def start(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that refreshes the feature tables."""
    return batches.start(
        warehouse,
        "feature_refresh",
        events.filter(F.col("event").isin(*INTERACTION_EVENTS)),
        apply,
        every,
    )


def apply(warehouse: Warehouse, batch: batches.MicroBatch) -> None:
    """Record batch metrics and refresh the features. On replay, each table resumes from its own high-water mark."""
    high_water_mark = relation.table(warehouse).mark
    is_after_mark = (
        F.lit(True)
        if high_water_mark is None
        else F.col("event_ts") > timestamp(high_water_mark)
    )
    metrics_df = batch.rows.agg(
        F.lit(batch.number).cast("long").alias("batch_number"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_if(is_after_mark)).alias("dropped_rows"),
    )
    batch.append(report_table(warehouse), metrics_df)
    refresh_features(warehouse, batch.rows)
