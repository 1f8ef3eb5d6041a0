"""Predefined engagement reports that run on the inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from watchloom.engagement import lifecycle, regions, segments, sessions, sketches
from watchloom.features import relation, user_facts
from watchloom.sources.inputs import EVENT_LOG, USER_SHARDS
from watchloom.storage.warehouse import Warehouse


def engagement_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return like, share and watch rates overall and by country, region and operating system."""
    pairs = relation.build(EVENT_LOG.read(spark, data_dir))
    facts = user_facts.build(USER_SHARDS.read(spark, data_dir))
    return segments.rates_by_segment(pairs, facts)


def user_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's region history as validity intervals."""
    return regions.history(USER_SHARDS.read(spark, data_dir))


def daily_region_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily watches, likes and shares by the user's region as of the event date."""
    return regions.daily_engagement(
        EVENT_LOG.read(spark, data_dir), user_region_history(spark, data_dir)
    )


def daily_engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of active, new, watching, liking and sharing users."""
    return lifecycle.daily_funnel(EVENT_LOG.read(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each week's new viewers who watch again in each later week."""
    return lifecycle.weekly_retention(EVENT_LOG.read(spark, data_dir))


def watch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every viewing session with its start time, end time and activity counts."""
    return sessions.summarize_sessions(EVENT_LOG.read(spark, data_dir))


def approx_video_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers per video."""
    return sketches.video_reach(EVENT_LOG.read(spark, data_dir))


def approx_watch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 of percentage watched per video."""
    return sketches.watch_quantiles(EVENT_LOG.read(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 90-day active users from stored daily sketches."""
    warehouse = Warehouse.temporary(spark)
    sketches.refresh_daily_users(warehouse, EVENT_LOG.read(spark, data_dir))
    return sketches.rolling_active_users(sketches.daily_users_table(warehouse).read())


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: videos and users that account for at least 0.1% of the event log."""
    return sketches.find_heavy_hitters(EVENT_LOG.read(spark, data_dir))
