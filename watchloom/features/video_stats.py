"""Per-video like, share and watch rates, normalized to down-weight users with high average engagement."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.features import relation, user_metrics
from watchloom.functions.stats import SampleStats, pooled_mean
from watchloom.operators.joins import lookup
from watchloom.operators.merge import Assignments, MergeKey, sum_assignments, new, old
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse

# Maps each engagement metric to its per-video rate column.
RATES = {
    "like": "user_normalized_like_perc",
    "share": "user_normalized_share_perc",
    "watch_percentage": "user_normalized_watch_percentage_perc",
}


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the video statistics table."""
    return KeyedTable(
        warehouse,
        "video_stats",
        MergeKey(("video_id",)),
        mark_column="last_update_timestamp",
    )


def build(user_video_df: DataFrame, user_metrics_df: DataFrame) -> DataFrame:
    """Compute the per-video mean of each outcome times (1 - the user's average). Unmatched users contribute 0."""
    user_averages_df = user_metrics_df.select(
        "user_id", *(f"user_{metric}_avg" for metric in RATES)
    )
    return (
        lookup(user_video_df, user_averages_df, "user_id")
        .groupBy("video_id")
        .agg(*_aggregates())
    )


def refresh(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Rebuild the statistics, or incrementally merge the user-video pairs watched after the high-water mark.

    An incremental merge applies the current user averages to new pairs and does not recompute earlier contributions.
    """
    source = relation.table(warehouse)
    target = table(warehouse)
    user_metrics_df = user_metrics.table(warehouse).read()
    if rebuild or target.mark is None:
        target.replace(build(source.read(), user_metrics_df))
    elif source.has_rows_after(target.mark):
        target.upsert(
            build(source.read_after(target.mark), user_metrics_df),
            weighted_by_impressions(*RATES.values()),
        )


@cache
def weighted_by_impressions(*rates: str) -> Assignments:
    """Return merge assignments that sum impressions and take the impression-weighted average of each rate."""
    return sum_assignments("total_impressions") | {
        rate: pooled_mean(
            *(SampleStats(side("total_impressions"), side(rate)) for side in (old, new))
        )
        for rate in rates
    }


@cache
def _aggregates() -> tuple[Column, ...]:
    return (
        *(
            F.avg(outcome * (1 - F.coalesce(f"user_{metric}_avg", F.lit(1.0)))).alias(
                RATES[metric]
            )
            for metric, outcome in relation.outcome_columns().items()
        ),
        F.count("user_id").alias("total_impressions"),
        F.max("last_watched_timestamp").alias("last_update_timestamp"),
    )
