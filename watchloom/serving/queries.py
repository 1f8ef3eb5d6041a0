"""Predefined serving queries. Each builds its upstream tables in a temporary warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchloom import timeline
from watchloom.embeddings import index
from watchloom.features import popularity, relation, user_facts
from watchloom.plans.feature_refresh import build_feature_tables, refresh_features
from watchloom.plans.nightly import refresh_viewing_tables
from watchloom.serving import charts, profiles
from watchloom.session import run_concurrently
from watchloom.sources.inputs import (
    EVENT_LOG,
    USER_SHARDS,
    VIDEO_EMBEDDINGS,
    VIDEO_OBJECTS,
)
from watchloom.storage.scratch import materialize
from watchloom.storage.warehouse import Warehouse


def region_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top 50 videos of the week with their post metadata."""
    _, _, ranking = _build_regional_tables(spark, data_dir)
    return charts.top_videos_by_region(ranking, VIDEO_OBJECTS.read(spark, data_dir))


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's 7-day popularity rank with its 90-day rank."""
    warehouse = Warehouse.temporary(spark)
    relation.refresh(warehouse, EVENT_LOG.read(spark, data_dir))
    _refresh_overall_rankings(warehouse)
    return charts.find_trending_videos(
        *(
            popularity.global_table(warehouse, days).read()
            for days in popularity.WINDOWS
        )
    )


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the weekly top 100 as of each midnight in the last two weeks."""
    warehouse = Warehouse.temporary(spark)
    charts.backfill_history(
        warehouse,
        EVENT_LOG.read(spark, data_dir),
        timeline.HISTORY_START,
        timeline.AS_OF.date(),
    )
    return charts.history_table(warehouse).read()


def video_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feature row per watched video with its quality, popularity, and file and index status."""
    warehouse = Warehouse.temporary(spark)
    refresh_features(warehouse, EVENT_LOG.read(spark, data_dir))
    _refresh_overall_rankings(warehouse)
    profiles.refresh_videos(
        warehouse,
        VIDEO_OBJECTS.read(spark, data_dir),
        VIDEO_EMBEDDINGS.read(spark, data_dir),
    )
    return profiles.video_table(warehouse).read()


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feature row per user with profile facts and engagement metrics."""
    warehouse = Warehouse.temporary(spark)
    as_of_date = timeline.AS_OF.date()
    run_concurrently(
        spark,
        partial(
            refresh_features,
            warehouse,
            EVENT_LOG.read(spark, data_dir),
            through="user_metrics",
        ),
        partial(
            user_facts.refresh, warehouse, USER_SHARDS.read(spark, data_dir), as_of_date
        ),
    )
    profiles.refresh_users(warehouse, as_of_date)
    return profiles.user_table(warehouse).read()


def creator_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality and impression metrics per creator."""
    quality = build_feature_tables(EVENT_LOG.read(spark, data_dir))["video_quality"]
    return profiles.aggregate_creator_quality(
        VIDEO_OBJECTS.read(spark, data_dir), quality
    )


def _build_regional_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    warehouse = Warehouse.temporary(spark)
    pairs, facts = refresh_viewing_tables(warehouse, data_dir, timeline.AS_OF)
    popularity.refresh_local(warehouse, timeline.AS_OF, popularity.WEEK_DAYS)
    return pairs, facts, popularity.local_table(warehouse, popularity.WEEK_DAYS).read()


def _refresh_overall_rankings(warehouse: Warehouse) -> None:
    jobs = (
        partial(popularity.refresh_global, warehouse, timeline.AS_OF, days)
        for days in popularity.WINDOWS
    )
    run_concurrently(warehouse.spark, *jobs)
