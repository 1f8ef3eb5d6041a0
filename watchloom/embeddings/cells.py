"""Clusters video vectors into cells of similar content so that a search only scans a few cells."""

from pyspark.sql import functions as F

from watchloom.embeddings.vectors import VideoVectors
from watchloom.operators import kmeans
from watchloom.operators.vectors import unpacked
from watchloom.session import run_concurrently
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse


def centroids_table(warehouse: Warehouse) -> Table:
    """Return the table of centroids: each ``cell`` with its ``size`` and mean ``vector``."""
    return Table(warehouse, "video_cell_centers")


def assignments_table(warehouse: Warehouse) -> Table:
    """Return the table of videos with their ``vector``, ``cell`` and ``center_distance``, clustered by cell."""
    return Table(warehouse, "video_cells", sort_by=["cell"])


def refresh(warehouse: Warehouse, videos: VideoVectors) -> None:
    """Rebuild the centroid and assignment tables, using about sqrt(n) cells for n videos."""
    clustering = kmeans.cluster(
        videos.rows, videos.size, kmeans.balanced_cells(videos.size)
    )
    # Unlike repartition, the rebalance hint splits a skewed cell across several tasks.
    assignments = kmeans.with_center_distance(clustering).hint(
        "rebalance", F.col("cell")
    )
    run_concurrently(
        warehouse.spark,
        lambda: centroids_table(warehouse).replace(unpacked(clustering.centers.rows)),
        lambda: assignments_table(warehouse).replace(unpacked(assignments)),
    )
