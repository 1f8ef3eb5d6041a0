"""Report the rows dropped by watermark-based merges and the resulting drift from a full rebuild."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchloom.features.relation import PAIR, has_both_ids
from watchloom.functions.times import timestamp
from watchloom.sources.events import (
    WATCH,
    interactions,
    is_event,
    filter_received_before,
    received_date,
    filter_received_since,
    watches,
)

# Differences between means below this tolerance are floating-point rounding error.
_MEAN_TOLERANCE = 1e-9
_TIMESTAMP_COLUMNS = (
    "last_watched_timestamp",
    "last_liked_timestamp",
    "last_shared_timestamp",
)


def loss_report(events: DataFrame, built_at: datetime) -> DataFrame:
    """Count the interactions received since the relation was built, by date, event and merge outcome.

    A row is dropped if it has no timestamp (``no_time``), is at or before the watermark (``late``), or is a like or
    share with a null ID (``null_id``) or no matching watch in the same batch (``no_watch``). Otherwise it is ``merged``.
    """
    watermark = (
        watches(filter_received_before(events, built_at))
        .agg(F.max("event_ts"))
        .first()[0]
    )
    is_new = F.col("received_at") >= timestamp(built_at)
    if watermark is None:
        in_batch = F.lit(True)
    else:
        # Rows received before the build can be skipped: none of their watches is after the watermark.
        events = filter_received_since(events, built_at)
        in_batch = F.col("event_ts") > timestamp(watermark)

    flags = (
        is_new.alias("is_new"),
        F.isnull("event_ts").alias("is_untimed"),
        in_batch.alias("in_batch"),
    )
    # Pre-aggregate so each window partition has only a few rows per day, even for hot keys.
    counts = (
        interactions(events).groupBy(*PAIR, received_date(), "event", *flags).count()
    )
    has_watch_in_batch = (
        F.count_if(is_event(WATCH) & F.col("in_batch")).over(Window.partitionBy(*PAIR))
        > 0
    )
    outcome = (
        F.when(F.col("is_untimed"), "no_time")
        .when(~F.col("in_batch"), "late")
        .when(is_event(WATCH), "merged")
        .when(~has_both_ids(), "null_id")
        .when(~has_watch_in_batch, "no_watch")
        .otherwise("merged")
    )
    return (
        counts.withColumn("outcome", outcome)
        .filter("is_new")
        .groupBy("received_date", "event", "outcome")
        .agg(F.sum("count").alias("row_count"))
    )


def relation_drift(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the rebuilt pairs that are missing or different in the merged relation, excluding null IDs."""

    def any_column_differs(*columns: str) -> Column:
        return ~F.expr(
            " AND ".join(f"merged.{name} <=> rebuilt.{name}" for name in columns)
        )

    is_missing = F.isnull("merged.user_id")
    mean_diff = F.abs(
        F.col("merged.mean_percentage_watched")
        - F.col("rebuilt.mean_percentage_watched")
    )
    joined = (
        rebuilt.filter(has_both_ids())
        .alias("rebuilt")
        .join(merged.alias("merged"), list(PAIR), "left")
    )
    return joined.select(
        *PAIR,
        is_missing.alias("missing"),
        (~is_missing & (mean_diff > _MEAN_TOLERANCE)).alias("mean_differs"),
        (~is_missing & any_column_differs("liked", "shared")).alias("flags_differ"),
        (~is_missing & any_column_differs(*_TIMESTAMP_COLUMNS)).alias("times_differ"),
    ).filter("missing OR mean_differs OR flags_differ OR times_differ")


def quality_drift(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare each video's impressions and score between the merged and rebuilt quality tables."""

    def select_metrics(quality: DataFrame, prefix: str) -> DataFrame:
        metrics = quality.filter(F.isnotnull("video_id")).select(
            "video_id", "total_impressions", "quality_score"
        )
        return metrics.toDF("video_id", f"{prefix}_impressions", f"{prefix}_score")

    joined = select_metrics(rebuilt, "rebuilt").join(
        select_metrics(merged, "merged"), "video_id", "left"
    )
    return joined.select(
        "video_id",
        "rebuilt_impressions",
        "merged_impressions",
        F.try_divide("merged_impressions", "rebuilt_impressions").alias(
            "impression_ratio"
        ),
        "rebuilt_score",
        "merged_score",
        (F.col("merged_score") - F.col("rebuilt_score")).alias("score_gap"),
    )
