"""The user-video relation, with one row per watched pair. All other engagement features are derived from it."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.operators.merge import MergeKey, largest
from watchloom.sources.events import (
    LIKE,
    SHARE,
    WATCH,
    filter_event_time_after,
    interactions,
    is_event,
)
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse

PAIR = ("user_id", "video_id")

# Columns of ``pair_totals``, grouped by how they are merged across batches: sum or max.
SUMMED_TOTALS = ("watches", "percentage_sum")
LARGEST_TOTALS = (
    "last_watched_timestamp",
    "last_liked_timestamp",
    "liked",
    "last_shared_timestamp",
    "shared",
)

# The feature refresh and the nightly run both write the relation, so it has a dedicated lock.
LOCK = "relation"


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the user-video relation table."""
    return KeyedTable(
        warehouse, "relation", MergeKey(PAIR), mark_column="last_watched_timestamp"
    )


def build(events: DataFrame) -> DataFrame:
    """Build the relation from an event log in one scan and one shuffle."""
    return from_totals(interactions(events).groupBy(*PAIR).agg(*pair_totals()))


def refresh(warehouse: Warehouse, events: DataFrame, rebuild: bool = False) -> None:
    """Build the relation, or merge in the events whose event time is after its watermark.

    A merge is cheap but lossy. It misses late-arriving events at or before the watermark, drops likes and
    shares whose pair has no watch in the same batch, and overwrites a rewatched pair's mean and timestamps.
    ``audits.merge_losses`` measures the effect; ``streaming.relation`` is the lossless alternative.
    """
    with warehouse.exclusive(LOCK):
        target = table(warehouse)
        if rebuild or target.mark is None:
            target.replace(build(events))
        else:
            target.upsert(
                build(filter_event_time_after(events, target.mark)),
                largest("liked", "shared"),
            )


def has_both_ids() -> Column:
    """Return a predicate that is true when both ``user_id`` and ``video_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("video_id").isNotNull()


@cache
def pair_totals() -> tuple[Column, ...]:
    """Return aggregates over a pair's interactions that can be merged losslessly across batches.

    A like or share counts only if both IDs are non-null.
    """
    is_like = is_event(LIKE) & has_both_ids()
    is_share = is_event(SHARE) & has_both_ids()
    event_ts = F.col("event_ts")
    return (
        F.count("percentage_watched").alias("watches"),
        F.coalesce(F.sum("percentage_watched"), F.lit(0.0)).alias("percentage_sum"),
        F.max(F.when(is_event(WATCH), event_ts)).alias("last_watched_timestamp"),
        F.max(F.when(is_like, event_ts)).alias("last_liked_timestamp"),
        F.max(is_like).alias("liked"),
        F.max(F.when(is_share, event_ts)).alias("last_shared_timestamp"),
        F.max(is_share).alias("shared"),
    )


def from_totals(totals: DataFrame, *keep: str) -> DataFrame:
    """Convert ``pair_totals`` rows with at least one watch to relation rows, retaining any ``keep`` columns."""
    return totals.filter(F.col("watches") > 0).select(
        *PAIR,
        "last_watched_timestamp",
        (F.col("percentage_sum") / F.col("watches") / 100).alias(
            "mean_percentage_watched"
        ),
        "last_liked_timestamp",
        "liked",
        "last_shared_timestamp",
        "shared",
        *keep,
    )


def outcome_columns() -> dict[str, Column]:
    """Return the like, share and watch outcomes as numeric columns, keyed by the names used in downstream tables."""
    return {
        "like": F.col("liked").cast("int"),
        "share": F.col("shared").cast("int"),
        "watch_percentage": F.col("mean_percentage_watched"),
    }


def likes(relation: DataFrame) -> DataFrame:
    """Return the pairs that were watched and liked. Both IDs are always non-null."""
    return relation.filter("liked").select(*PAIR)
