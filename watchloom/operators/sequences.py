"""Operators over the time-ordered rows of each key.

A window partitioned by key alone would put a hot key in a single task. These operators split each key into time
buckets, process each bucket separately, and pass only a summary between adjacent buckets.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchloom.functions.times import time_bucket
from watchloom.storage.scratch import materialize


def session_starts(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Return the ``session_start`` for each key and time bucket. Inactivity of ``gap`` or more starts a new session.

    Args:
        spans: rows with the keys, a time bucket (``slot``) of width ``gap``, and the ``first_at`` and ``last_at`` of
            some activity in it. A bucket is too short to contain such a gap, so it belongs to a single session.
    """
    buckets = spans.groupBy(*keys, "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    key_window = Window.partitionBy(*keys).orderBy("slot")
    is_same_session = F.col("first_at") < F.lag("last_at").over(key_window) + gap
    with_starts = buckets.withColumn(
        "starts_at", F.when(is_same_session, None).otherwise(F.col("first_at"))
    )
    return with_starts.select(
        *keys, "slot", F.max("starts_at").over(key_window).alias("session_start")
    )


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Return the keys, ``value`` and ``next_value`` of consecutive rows that are at most ``max_gap`` apart.

    Rows are deduplicated, then ordered by time and value.
    """
    event = F.struct(F.col(time_col).alias("time"), F.col(value_col).alias("value"))
    deduplicated = materialize(df.select(*keys, time_col, value_col).distinct())
    events = deduplicated.select(
        *keys, time_bucket(F.col(time_col), max_gap).alias("slot"), event.alias("step")
    )
    # Copy each bucket's first row into the previous bucket. It sorts last there, so it can only end a pair.
    boundary_events = events.groupBy(*keys, (F.col("slot") - 1).alias("slot")).agg(
        F.min("step").alias("step")
    )
    next_event = F.lead("step").over(Window.partitionBy(*keys, "slot").orderBy("step"))
    return (
        events.unionByName(boundary_events)
        .withColumn("next", next_event)
        .filter(F.col("next.time") <= F.col("step.time") + max_gap)
        .select(*keys, "step.value", F.col("next.value").alias("next_value"))
    )


def count_and_max_in_window(
    anchors: DataFrame, events: DataFrame, keys: Sequence[str], radius: timedelta
) -> DataFrame:
    """Return the ``count`` and ``max`` of same-key event values at most ``radius`` before or after each anchor.

    This avoids a range join. With buckets twice as wide as the radius, an anchor's range covers the end of one bucket
    and the start of the next, so two running aggregates suffice regardless of event density.

    Args:
        anchors: distinct rows of the keys and a ``time``.
        events: the keys, a ``time`` and a non-null ``value``.
    """
    time, is_start = F.col("time"), F.col("is_start")
    range_bounds = anchors.withColumn(
        "is_start", F.explode(F.array(F.lit(True), F.lit(False)))
    ).select(
        *keys,
        time.alias("anchor"),
        "is_start",
        F.when(is_start, time - radius).otherwise(time + radius).alias("time")
    )
    bucket_window = Window.partitionBy(*keys, "slot")
    desc_window = bucket_window.orderBy(time.desc())
    asc_window = bucket_window.orderBy(time)
    partial_aggregates = {
        name: F.when(is_start, aggregate.over(desc_window)).otherwise(
            aggregate.over(asc_window)
        )
        for name, aggregate in (("count", F.count("value")), ("max", F.max("value")))
    }
    return (
        range_bounds.unionByName(events, allowMissingColumns=True)
        .withColumn("slot", time_bucket(time, 2 * radius))
        .withColumns(partial_aggregates)
        .filter(F.isnotnull("anchor"))
        .groupBy(*keys, F.col("anchor").alias("time"))
        .agg(F.sum("count").alias("count"), F.max("max").alias("max"))
    )
