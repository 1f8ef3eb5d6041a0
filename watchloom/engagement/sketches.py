"""Approximate metrics from bounded-size sketches, for cases where an exact result would shuffle every ID.

Distinct users are counted with theta sketches. Small sets are counted exactly, and an estimate depends only on the
set of IDs, not on ordering, duplicates or partitioning.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from watchloom.sources.events import (
    event_date,
    filter_event_dates,
    watches,
    with_payload,
)
from watchloom.storage.tables import DailyTable
from watchloom.storage.warehouse import Warehouse

ACTIVITY_WINDOWS = (1, 7, 90)
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
HEAVY_HITTER_THRESHOLD = 0.001

# A sketch retains 2 ** n hashes, giving a standard error of 1.6% per video and 0.8% per day.
_VIDEO_SKETCH_SIZE = 12
_DAY_SKETCH_SIZE = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# Frequency sketches are merged in two stages so that no single task receives a sketch from every partition.
_SKETCHES_PER_MERGE = 512


def video_reach(events: DataFrame) -> DataFrame:
    """Return each video's exact watch count and estimated number of distinct viewers."""
    viewers = F.theta_sketch_estimate(_user_sketch(_VIDEO_SKETCH_SIZE))
    return _group_watches_by_video(events).agg(
        F.count("*").alias("watches"), viewers.alias("viewers_estimate")
    )


def watch_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the ``QUANTILES`` of percentage watched per video. Results are observed values, never interpolated."""
    quantiles = F.percentile_approx(
        "percentage_watched", list(QUANTILES.values()), _RANK_ACCURACY
    )
    return _group_watches_by_video(events).agg(
        F.count("*").alias("watches"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def daily_users_table(warehouse: Warehouse) -> DailyTable:
    """Return the table that stores one active-user sketch per date."""
    return DailyTable(warehouse, "daily_user_sketches", "event_date")


def refresh_daily_users(
    warehouse: Warehouse, events: DataFrame, dates: Sequence[date] | None = None
) -> None:
    """Rebuild the active-user sketches for ``dates``, or for all dates by default."""
    if dates is None:
        daily_users_table(warehouse).replace(_sketch_daily_users(events))
    else:
        daily_users_table(warehouse).replace_dates(
            _sketch_daily_users(filter_event_dates(events, dates)), dates
        )


def rolling_active_users(
    daily_sketches: DataFrame, window_days: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Estimate active users over the trailing calendar-day windows ending on each stored date."""
    age = F.col("age")
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )

    def estimate_active_users(days: int) -> Column:
        union = F.theta_union_agg(F.when(age < days, F.col("users")), _DAY_SKETCH_SIZE)
        return F.theta_sketch_estimate(union).alias(f"users_{days}d")

    return (
        exploded.groupBy(F.date_add("event_date", age).alias("event_date"))
        .agg(
            F.bool_or(age == 0).alias("is_stored"),
            *map(estimate_active_users, window_days),
        )
        .filter("is_stored")
        .drop("is_stored")
    )


def find_heavy_hitters(
    events: DataFrame, threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return every video and user whose fraction of all rows is at least ``threshold``, and none below half of that.

    A frequency sketch with m counters has an error of at most 3.5 / m of the row count. It is sized to keep that below
    ``threshold / 4``, and IDs are reported when their estimated fraction is at least ``0.75 * threshold``.
    """
    num_counters = round(16 / threshold)
    ids = with_payload(events).select(
        F.stack(F.lit(2), F.lit("video"), "video_id", F.lit("user"), "user_id").alias(
            "id_type", "id_value"
        ),
        F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("part"),
    )
    partial_sketches = ids.groupBy("id_type", "part").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(id_value, {num_counters})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("id_type").agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    estimates = merged_sketches.select(
        "id_type",
        "rows",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_counters})")),
    )
    heavy_hitters = estimates.filter(
        F.isnotnull("item") & (F.col("count") >= 0.75 * threshold * F.col("rows"))
    )
    return heavy_hitters.select(
        "id_type",
        F.col("item").alias("id_value"),
        F.col("count").alias("rows_estimate"),
    )


def _group_watches_by_video(events: DataFrame) -> GroupedData:
    return watches(events).filter(F.isnotnull("video_id")).groupBy("video_id")


def _sketch_daily_users(events: DataFrame) -> DataFrame:
    valid_events = with_payload(events.filter(F.isnotnull("event_ts"))).filter(
        F.isnotnull("user_id")
    )
    return valid_events.groupBy(event_date()).agg(
        _user_sketch(_DAY_SKETCH_SIZE).alias("users")
    )


def _user_sketch(log2_size: int) -> Column:
    """Build a theta sketch of user IDs, hashing them first because sketches skip the empty string, a valid ID."""
    return F.theta_sketch_agg(
        F.when(F.isnotnull("user_id"), F.xxhash64("user_id")), log2_size
    )
