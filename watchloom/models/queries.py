"""End-to-end queries that run the models on the inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from watchloom import timeline
from watchloom.features import relation
from watchloom.models import (
    co_likes,
    cold_start,
    like_odds,
    user_segments,
    watch_effects,
    watch_next,
)
from watchloom.plans.content_run import build_pairs_and_vectors
from watchloom.plans.feature_refresh import build_feature_tables
from watchloom.session import run_concurrently
from watchloom.sources.events import filter_event_time_before
from watchloom.sources.inputs import EVENT_LOG
from watchloom.storage.warehouse import Warehouse


def co_liked_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's ten most similar videos by co-likes."""
    return co_likes.find_similar_videos(
        relation.likes(relation.build(EVENT_LOG.read(spark, data_dir)))
    )


def co_like_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos into connected components of mutual top co-like neighbors."""
    return co_likes.group_mutual_neighbors(co_liked_videos(spark, data_dir))


def next_video_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between consecutively watched videos."""
    return watch_next.transitions(EVENT_LOG.read(spark, data_dir))


def video_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's PageRank in the watch-next graph."""
    return watch_next.graph_rank(next_video_transitions(spark, data_dir))


def video_effect_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's watched fraction, adjusted for user effects."""
    return watch_effects.fit(relation.build(EVENT_LOG.read(spark, data_dir)))


def cold_start_watch_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each embedded video's watched fraction from its content and return it with the observed fraction."""
    warehouse = Warehouse.temporary(spark)
    pairs, videos = build_pairs_and_vectors(spark, data_dir)
    examples = cold_start.with_labels(videos.rows, pairs)
    cold_start.fit(warehouse, examples)
    return cold_start.predict(examples, cold_start.load(warehouse))


def user_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active user to one of eight segments."""
    metrics = build_feature_tables(
        EVENT_LOG.read(spark, data_dir), through="user_metrics"
    )["user_metrics"]
    return user_segments.segment(metrics)
