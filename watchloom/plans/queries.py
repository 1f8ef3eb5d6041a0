"""Predefined runs of the multi-table jobs, each starting from an empty temporary warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom import timeline
from watchloom.embeddings import index
from watchloom.embeddings.model import hashed_model
from watchloom.features import video_quality
from watchloom.functions.times import date_range, midnight
from watchloom.operators.merge import union_all
from watchloom.plans import drills, embedding_run, feature_refresh, nightly
from watchloom.sources.events import filter_received_before
from watchloom.sources.inputs import EVENT_LOG, VIDEO_OBJECTS
from watchloom.storage.warehouse import Warehouse


def nightly_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial nightly refresh and report table row counts and ranking scores."""
    return nightly.run(Warehouse.temporary(spark), data_dir, timeline.AS_OF)


def feature_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feature tables after each of four refreshes: empty log, initial build, merge and rerun."""
    warehouse = Warehouse.temporary(spark)
    return union_all(
        feature_refresh.run(warehouse, data_dir, as_of).select(
            F.lit(run_number).alias("run_number"), "*"
        )
        for run_number, as_of in enumerate(
            (datetime.min, timeline.FIRST_BUILD, None, None), start=1
        )
    )


def feature_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality scores after restarting a merge that was interrupted while writing video statistics."""
    warehouse = Warehouse.temporary(spark)
    events = EVENT_LOG.read(spark, data_dir)
    feature_refresh.refresh_features(
        warehouse, filter_received_before(events, timeline.FIRST_BUILD)
    )
    drills.simulate_interrupted_refresh(warehouse, events, stop_at="video_stats")
    feature_refresh.refresh_features(warehouse, events)
    scores = video_quality.table(warehouse).read()
    return scores.select(
        "video_id",
        "last_update_timestamp",
        "total_impressions",
        "normalized_watch_perc",
        "quality_score",
    )


def feature_refresh_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality scores after replaying the midnight refresh for each day of the last week."""
    warehouse = Warehouse.temporary(spark)
    run_times = map(
        midnight, date_range(timeline.LAST_WEEK_START.date(), timeline.AS_OF.date())
    )
    feature_refresh.replay(warehouse, EVENT_LOG.read(spark, data_dir), run_times)
    return video_quality.table(warehouse).read()
