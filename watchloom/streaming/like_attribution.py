"""Attribute likes to watches with the same user and video within a time window, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchloom.features.relation import PAIR, has_both_ids
from watchloom.functions.times import time_bucket
from watchloom.operators.joins import lookup
from watchloom.operators.merge import MergeKey, largest
from watchloom.operators.sequences import count_and_max_in_window
from watchloom.sources.events import LIKE, WATCH, interactions, is_event, is_late
from watchloom.storage.scratch import materialize_with_metrics
from watchloom.storage.tables import DailyTable
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches

RADIUS = timedelta(minutes=10)


def table(warehouse: Warehouse) -> DailyTable:
    """Return the table of likes, each with its matching watch count (possibly 0) and maximum percentage watched."""
    return DailyTable(
        warehouse, "attributed_likes", "liked_at", MergeKey((*PAIR, "liked_at"))
    )


def watches_table(warehouse: Warehouse) -> DailyTable:
    """Return the state table for matching future likes: maximum percentage (``value``) per user, video and ``time``."""
    return DailyTable(
        warehouse, "attributable_watches", "time", MergeKey((*PAIR, "time"))
    )


def start(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the attribution query, dropping events that are over an hour late or missing an ID or timestamp."""
    valid_events = interactions(events, (WATCH, LIKE)).filter(
        has_both_ids() & ~is_late()
    )
    return batches.start(warehouse, "like_attribution", valid_events, apply, every)


def apply(warehouse: Warehouse, batch: batches.MicroBatch) -> None:
    """Upsert the batch's watches, then attribute its likes and any existing likes those watches may affect."""
    like_table = table(warehouse)
    watch_table = watches_table(warehouse)
    grouped_events = batch.rows.groupBy(*PAIR, F.col("event_ts").alias("time"), "event")
    # A like within RADIUS of a batch event can match watches up to 2 * RADIUS from that event.
    date_bounds = {
        bound: F.collect_set((F.col("time") + offset).cast("date").cast("string"))
        for bound, offset in (("before", -2 * RADIUS), ("after", 2 * RADIUS))
    }
    grouped_events, date_bounds = materialize_with_metrics(
        grouped_events.agg(F.max("percentage_watched").alias("value")), **date_bounds
    )
    partition_dates = {*date_bounds["before"], *date_bounds["after"]}
    new_watches = grouped_events.filter(is_event(WATCH)).drop("event")
    batch.upsert(watch_table, new_watches, largest("value"))

    pending_likes = grouped_events.filter(is_event(LIKE)).select(*PAIR, "time")
    if like_table.exists:
        existing_likes = like_table.read_dates(partition_dates).select(
            *PAIR, F.col("liked_at").alias("time")
        )
        pending_likes = pending_likes.union(
            _filter_likes_near_watches(existing_likes, new_watches)
        ).distinct()
    attributed_likes = count_and_max_in_window(
        pending_likes, watch_table.read_dates(partition_dates), PAIR, RADIUS
    )
    batch.upsert(
        like_table,
        attributed_likes.toDF(*PAIR, "liked_at", "matched_watches", "best_percentage"),
    )


def _filter_likes_near_watches(likes: DataFrame, watches: DataFrame) -> DataFrame:
    """Return likes whose user-video pair has a watch in the same or an adjacent time bucket."""
    bucket = time_bucket(F.col("time"), RADIUS)
    affected_buckets = watches.select(
        *PAIR, F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
    ).distinct()
    return lookup(
        likes.withColumn("slot", bucket), affected_buckets, [*PAIR, "slot"], "left_semi"
    ).select(*likes.columns)
