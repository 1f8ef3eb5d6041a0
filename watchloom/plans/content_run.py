"""Refresh job for all tables and models derived from the video vectors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchloom.embeddings import backlog, cells, index, projection, vectors
from watchloom.features import relation
from watchloom.models import cold_start
from watchloom.session import run_concurrently
from watchloom.sources.inputs import EVENT_LOG, VIDEO_EMBEDDINGS
from watchloom.storage.scratch import materialize, scratch_scope
from watchloom.storage.warehouse import Warehouse


def run(warehouse: Warehouse, objects: DataFrame) -> None:
    """Rebuild the current index, then use it and the relation to refresh the cells, projection and cold-start model."""
    with warehouse.exclusive("content_refresh"), scratch_scope(warehouse.spark):
        videos = load_current_vectors(warehouse, objects)
        run_concurrently(
            warehouse.spark,
            partial(cells.refresh, warehouse, videos),
            partial(projection.fit, warehouse, videos.rows),
            partial(
                cold_start.fit,
                warehouse,
                cold_start.with_labels(videos.rows, relation.table(warehouse).read()),
            ),
        )


def load_current_vectors(
    warehouse: Warehouse, objects: DataFrame
) -> vectors.VideoVectors:
    """Refresh the current index and return one pooled vector for the current version of each file."""
    return vectors.pool(
        index.refresh_current(warehouse, objects, backlog.table(warehouse).read())
    )


def build_pairs_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, vectors.VideoVectors]:
    """Build the relation and the video vectors from ``data_dir`` concurrently, without a warehouse."""
    pairs, videos = run_concurrently(
        spark,
        lambda: materialize(relation.build(EVENT_LOG.read(spark, data_dir))),
        lambda: vectors.pool(VIDEO_EMBEDDINGS.read(spark, data_dir)),
    )
    return pairs, videos
