"""Daily watch-fraction statistics per video, and their exact all-time rollup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchloom.sources.events import event_date, watches
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse


def daily_table(warehouse: Warehouse) -> Table:
    """Return the daily watch statistics table."""
    return Table(warehouse, "daily_watch_stats")


def build_daily(events: DataFrame) -> DataFrame:
    """Compute the count, mean and stddev of the watched fraction per video and date. Null grouping keys are kept."""
    fraction = F.col("percentage_watched") / 100
    return (
        watches(events)
        .groupBy("video_id", event_date())
        .agg(
            F.count("*").alias("watches"),
            F.avg(fraction).alias("mean_fraction"),
            F.stddev(fraction).alias("stddev_fraction"),
        )
    )


def pool_days(daily_df: DataFrame) -> DataFrame:
    """Roll up daily statistics per video. The result is equivalent to aggregating the raw watch events.

    Between-day variance is computed around the overall mean, because subtracting large sums would cause
    catastrophic cancellation. The window that supplies this mean holds one row per day.
    """
    watch_count = F.col("watches")
    mean = F.col("mean_fraction")
    video_window = Window.partitionBy("video_id")
    with_mean_df = daily_df.withColumn(
        "overall_mean",
        F.sum(watch_count * mean).over(video_window)
        / F.sum(watch_count).over(video_window),
    )
    sum_of_squares = (watch_count - 1) * F.zeroifnull(
        "stddev_fraction"
    ) ** 2 + watch_count * (mean - F.col("overall_mean")) ** 2
    return with_mean_df.groupBy("video_id").agg(
        F.count("*").alias("days"),
        F.sum(watch_count).alias("watches"),
        F.max("overall_mean").alias("mean_fraction"),
        F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(watch_count) - 1)).alias(
            "stddev_fraction"
        ),
    )
