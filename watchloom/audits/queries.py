"""Predefined audit queries over the event log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from watchloom import timeline
from watchloom.audits import anomalies, backtest, deliveries, merge_losses, payloads
from watchloom.features import event_counts, popularity, relation
from watchloom.plans.feature_refresh import (
    build_feature_tables,
    build_and_merge_feature_tables,
)
from watchloom.session import run_concurrently
from watchloom.sources.inputs import EVENT_LOG, USER_SHARDS
from watchloom.storage.warehouse import Warehouse


def event_payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed watch, like and share rows, with ``problem`` set on the quarantined ones."""
    warehouse = Warehouse.temporary(spark)
    payloads.refresh(warehouse, EVENT_LOG.read(spark, data_dir))
    quarantined = payloads.quarantine_table(warehouse).read().drop("params")
    return (
        payloads.typed_table(warehouse)
        .read()
        .unionByName(quarantined, allowMissingColumns=True)
    )


def event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per received date."""
    return deliveries.daily_quality(EVENT_LOG.read(spark, data_dir))


def event_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event's daily count against its trailing seven-day baseline."""
    return anomalies.flag_anomalies(event_counts.build(EVENT_LOG.read(spark, data_dir)))


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the interactions that one relation merge applies or drops, by date and reason."""
    return merge_losses.loss_report(
        EVENT_LOG.read(spark, data_dir), timeline.FIRST_BUILD
    )


def relation_merge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-video pairs that differ between an incremental merge and a full rebuild."""
    return merge_losses.relation_drift(
        *_merged_and_rebuilt(spark, data_dir, "relation")
    )


def video_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's impressions and score between an incremental merge and a full rebuild."""
    return merge_losses.quality_drift(
        *_merged_and_rebuilt(spark, data_dir, "video_quality")
    )


def _merged_and_rebuilt(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[DataFrame]:
    events = EVENT_LOG.read(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: build_and_merge_feature_tables(
            events, timeline.FIRST_BUILD, through=table_name
        )[table_name],
        lambda: build_feature_tables(events, through=table_name)[table_name],
    )
