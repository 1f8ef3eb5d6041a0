"""Predefined queries that run the content jobs on the inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom import timeline
from watchloom.embeddings import cells, index, projection
from watchloom.features import popularity, relation
from watchloom.functions.times import timestamp
from watchloom.plans.content_run import build_pairs_and_vectors
from watchloom.sources.inputs import VIDEO_EMBEDDINGS, VIDEO_OBJECTS
from watchloom.storage.warehouse import Warehouse


def video_index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video index after an initial load of the earlier embeddings and an incremental run over all of them."""
    warehouse = Warehouse.temporary(spark)
    embeddings = VIDEO_EMBEDDINGS.read(spark, data_dir)
    index.refresh(
        warehouse,
        embeddings.filter(F.col("embedded_at") < timestamp(timeline.FIRST_BUILD)),
    )
    index.refresh(warehouse, embeddings)
    return index.table(warehouse).read()


def video_index_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current index: deduplicated segments, excluding deleted files and replaced versions."""
    objects = VIDEO_OBJECTS.read(spark, data_dir)
    embeddings = VIDEO_EMBEDDINGS.read(spark, data_dir)
    return index.refresh_current(Warehouse.temporary(spark), objects, embeddings)


def index_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each URI can be indexed and, if not, why."""
    return index.coverage_report(
        VIDEO_OBJECTS.read(spark, data_dir), VIDEO_EMBEDDINGS.read(spark, data_dir)
    )
