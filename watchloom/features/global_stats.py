"""Single-row table with the mean and standard deviation of each video rate, the baseline for quality scores."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.features import video_stats
from watchloom.functions.stats import (
    SampleStats,
    pooled_mean,
    pooled_stddev,
    as_scalar_subquery,
)
from watchloom.operators.merge import new, old
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse

# Maps each measure to its mean and standard deviation column names.
MEAN_STDDEV_COLUMNS = {
    "like": ("global_avg_user_normalized_likes", "global_stddev_user_normalized_likes"),
    "share": (
        "global_avg_user_normalized_shares",
        "global_stddev_user_normalized_shares",
    ),
    "watch_percentage": (
        "global_avg_user_normalized_watch_percentage",
        "global_stddev_user_normalized_watch_percentage",
    ),
}


def table(warehouse: Warehouse) -> Table:
    """Return the single-row global statistics table."""
    return Table(warehouse, "global_stats", mark_column="last_update_timestamp")


def build(videos: DataFrame) -> DataFrame:
    """Aggregate video statistics into exactly one row, weighting each video equally."""
    rate_aggregates = []
    for measure, (mean_col, stddev_col) in MEAN_STDDEV_COLUMNS.items():
        rate_col = video_stats.RATES[measure]
        rate_aggregates += [
            F.avg(rate_col).alias(mean_col),
            F.stddev(rate_col).alias(stddev_col),
        ]
    return videos.agg(
        *rate_aggregates,
        F.sum("total_impressions").alias("total_impressions"),
        F.max("last_update_timestamp").alias("last_update_timestamp"),
    )


def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Pool two single-row tables, weighted by impressions. Undefined results fall back to the stored value."""
    combined = batch.select(
        as_scalar_subquery(stored).alias("old"), F.struct(*batch.columns).alias("new")
    )
    return combined.select(*_pooled_columns())


def refresh(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Build the global statistics, or merge in the videos updated after the watermark.

    A merge counts the cumulative impressions of each updated video again in full.
    """
    source = video_stats.table(warehouse)
    target = table(warehouse)
    if rebuild or target.mark is None:
        target.replace(build(source.read()))
    elif source.has_rows_after(target.mark):
        updated_videos = source.read_after(target.mark).filter(
            F.col("total_impressions").isNotNull()
        )
        target.replace(merge(target.read(), build(updated_videos)))


@cache
def _pooled_columns() -> tuple[Column, ...]:
    pooled = {}
    for mean_col, stddev_col in MEAN_STDDEV_COLUMNS.values():
        samples = [
            SampleStats(side("total_impressions"), side(mean_col), side(stddev_col))
            for side in (old, new)
        ]
        pooled |= {mean_col: pooled_mean(*samples), stddev_col: pooled_stddev(*samples)}
    pooled["total_impressions"] = F.zeroifnull(old("total_impressions")) + F.zeroifnull(
        new("total_impressions")
    )
    pooled["last_update_timestamp"] = new("last_update_timestamp")
    return tuple(
        F.coalesce(value, old(name)).alias(name) for name, value in pooled.items()
    )
