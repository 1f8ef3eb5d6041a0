"""Anomaly detection on daily event counts using a rolling baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 7
ANOMALY_Z_SCORE = 3
# Floor the standard deviation so one extra event after a week of constant counts is not flagged.
_MIN_STDDEV = 1.0


def flag_anomalies(counts: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Flag anomalous daily counts by their z-score against the same event's preceding ``baseline_days`` dates.

    The series only includes dates with at least one event. An event name missing on such a date gets a count of 0.
    """
    baseline_window = (
        Window.partitionBy("event_name")
        .orderBy("event_date")
        .rowsBetween(-baseline_days, -1)
    )
    baseline_stats = {
        "baseline_mean": F.avg("event_count").over(baseline_window),
        "baseline_stddev": F.stddev("event_count").over(baseline_window),
    }
    z_score = (F.col("event_count") - F.col("baseline_mean")) / F.greatest(
        "baseline_stddev", F.lit(_MIN_STDDEV)
    )
    return (
        _fill_missing_counts(counts)
        .withColumns(baseline_stats)
        .filter(F.col("earlier_dates") >= baseline_days)
        .drop("earlier_dates")
        .withColumns(
            {
                "z_score": z_score,
                "is_anomaly": F.round(F.abs(z_score), 6) >= ANOMALY_Z_SCORE,
            }
        )
    )


def _fill_missing_counts(counts: DataFrame) -> DataFrame:
    """Zero-fill missing (event name, date) combinations. The collected array and maps hold one entry per date."""
    all_dates = counts.agg(F.sort_array(F.collect_set("event_date"))).scalar()
    counts_by_date = F.map_from_entries(
        F.collect_list(F.struct("event_date", "event_count"))
    )
    per_event = (
        counts.groupBy("event_name")
        .agg(counts_by_date.alias("by_date"))
        .withColumn("series", all_dates)
    )
    exploded = per_event.select(
        "event_name",
        "by_date",
        F.posexplode("series").alias("earlier_dates", "event_date"),
    )
    event_count = F.zeroifnull(F.try_element_at("by_date", "event_date"))
    return exploded.select(
        "event_date", "event_name", event_count.alias("event_count"), "earlier_dates"
    )
