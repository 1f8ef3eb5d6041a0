"""Entry points that run a streaming job over all available data in an input folder and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from watchloom.embeddings.model import hashed_model
from watchloom.features.queries import user_facts_init
from watchloom.sources.inputs import (
    EVENT_LOG,
    USER_SHARDS,
    VIDEO_EMBEDDINGS,
    VIDEO_OBJECTS,
)
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import (
    embedding,
    event_counts,
    like_attribution,
    redeliveries,
    region_leaders,
    relation,
    user_facts,
    video_index,
    video_windows,
)


def stream_relation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the user-video relation. The result matches a full batch build."""
    warehouse = Warehouse.temporary(spark)
    relation.start(warehouse, EVENT_LOG.stream(spark, data_dir)).awaitTermination()
    return relation.read(warehouse)


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return daily counts per event name."""
    warehouse = Warehouse.temporary(spark)
    event_counts.start(warehouse, EVENT_LOG.stream(spark, data_dir)).awaitTermination()
    return event_counts.table(warehouse).read()


def stream_user_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user exports and return the latest profile for each user."""
    warehouse = Warehouse.temporary(spark)
    user_facts.start(warehouse, USER_SHARDS.stream(spark, data_dir)).awaitTermination()
    return user_facts.read(warehouse)


def stream_video_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the embeddings and return the indexed video segments."""
    warehouse = Warehouse.temporary(spark)
    video_index.start(
        warehouse, VIDEO_EMBEDDINGS.stream(spark, data_dir)
    ).awaitTermination()
    vector_length = F.array_size("embedding").alias("vector_length")
    return (
        video_index.table(warehouse)
        .read()
        .select(
            *video_index.SEGMENT_KEY, *video_index.PRECEDENCE_COLUMNS, vector_length
        )
    )


def stream_video_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time watch, like and share statistics per video and 15-minute window."""
    warehouse = Warehouse.temporary(spark)
    video_windows.start(warehouse, EVENT_LOG.stream(spark, data_dir)).awaitTermination()
    return video_windows.read(warehouse)


def stream_event_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return deduplicated events with their first arrival time and delivery count."""
    warehouse = Warehouse.temporary(spark)
    redeliveries.start(warehouse, EVENT_LOG.stream(spark, data_dir)).awaitTermination()
    return redeliveries.table(warehouse).read()


def stream_like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time likes, each attributed to the watches within ten minutes of it."""
    warehouse = Warehouse.temporary(spark)
    like_attribution.start(
        warehouse, EVENT_LOG.stream(spark, data_dir)
    ).awaitTermination()
    return like_attribution.table(warehouse).read()


def stream_region_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched videos per region and day."""
    warehouse = Warehouse.temporary(spark)
    facts = user_facts_init(spark, data_dir)
    region_leaders.start(
        warehouse, EVENT_LOG.stream(spark, data_dir), facts
    ).awaitTermination()
    return region_leaders.table(warehouse).read()
