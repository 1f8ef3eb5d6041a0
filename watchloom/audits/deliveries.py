"""Daily data quality metrics for the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.sources.events import (
    MAX_PERCENTAGE,
    WATCH,
    is_event,
    is_late,
    received_date,
    with_payload,
)


def daily_quality(events: DataFrame) -> DataFrame:
    """Count rows per received date that lack a name or timestamp, or are malformed, late, duplicate or out of range."""
    issue_counts = (
        with_payload(events)
        .groupBy(received_date())
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull("event")).alias("unnamed_rows"),
            F.count_if(~F.col("is_well_formed")).alias("bad_json_rows"),
            F.count_if(F.isnull("event_ts")).alias("untimed_rows"),
            F.count_if(is_late()).alias("late_rows"),
            F.count_if(
                is_event(WATCH) & (F.col("percentage_watched") > MAX_PERCENTAGE)
            ).alias("over_100_rows"),
        )
    )
    duplicate_count = F.col("total_rows") - F.zeroifnull("first_deliveries")
    return issue_counts.join(
        _count_first_arrivals(events), "received_date", "left"
    ).select(
        *issue_counts.drop("over_100_rows").columns,
        duplicate_count.alias("repeated_rows"),
        "over_100_rows"
    )


def _count_first_arrivals(events: DataFrame) -> DataFrame:
    """Count distinct events by first received date. Payloads can be large, so only their hashes are shuffled."""
    payload_hash = F.unhex(F.sha2("params", 256))
    deduplicated = events.groupBy("event", payload_hash, "event_ts").agg(
        F.min("received_at").alias("received_at")
    )
    return deduplicated.groupBy(received_date()).agg(
        F.count("*").alias("first_deliveries")
    )
