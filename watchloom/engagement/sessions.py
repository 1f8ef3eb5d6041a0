"""Sessionization of each user's watches, likes and shares by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.features import activity
from watchloom.functions.times import time_bucket
from watchloom.operators.joins import lookup
from watchloom.operators.sequences import session_starts
from watchloom.sources.events import WATCH, interactions, is_event
from watchloom.storage.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def summarize_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session. Inactivity of at least ``gap`` starts a new session.

    A shared account may never go idle, producing one very large session. It is still aggregated across many tasks.
    """
    valid_events = interactions(events.filter(F.isnotnull("event_ts"))).filter(
        F.isnotnull("user_id")
    )
    bucket = time_bucket(F.col("event_ts"), gap).alias("slot")
    watched_video_id = F.when(is_event(WATCH), F.col("video_id")).alias("video_id")
    partial_aggregates = materialize(
        valid_events.groupBy("user_id", bucket, watched_video_id).agg(
            F.min("event_ts").alias("first_at"),
            F.max("event_ts").alias("last_at"),
            *activity.totals()
        )
    )
    return (
        lookup(
            partial_aggregates,
            session_starts(partial_aggregates, ["user_id"], gap),
            ["user_id", "slot"],
            "inner",
        )
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            *activity.sum_totals(),
            F.count_distinct("video_id").alias("videos")
        )
        .select(
            "user_id",
            "session_start",
            "session_end",
            *activity.COUNT_COLUMNS,
            "videos",
            activity.mean_fraction()
        )
    )
