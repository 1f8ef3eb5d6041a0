"""Dimensionality reduction of video vectors using principal component analysis (PCA)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchloom.embeddings.model import EMBEDDING_SIZE
from watchloom.functions.matrices import to_lists, to_matrix
from watchloom.operators.vectors import map_vectors, moments
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse

NUM_COMPONENTS = 32


class Projection(NamedTuple):
    """The mean vector and orthonormal principal directions, one per row, by descending explained variance."""

    mean: np.ndarray
    directions: np.ndarray


def table(warehouse: Warehouse) -> Table:
    """Return the projection table. ``component`` 0 holds the mean ``vector``; the rest hold the principal directions."""
    return Table(warehouse, "video_projection")


def fit(
    warehouse: Warehouse,
    videos: DataFrame,
    components: int = NUM_COMPONENTS,
    width: int = EMBEDDING_SIZE,
) -> None:
    """Fit and store an exact PCA. Only the ``width`` x ``width`` scatter matrix is decomposed on the driver."""
    stats = moments(videos, width)
    directions = np.linalg.eigh(stats.scatter).eigenvectors.T[::-1][:components]
    vectors = np.vstack([stats.mean, directions])
    arrow_table = pa.table(
        {
            "component": np.arange(len(vectors), dtype=np.int32),
            "vector": to_lists(vectors),
        }
    )
    table(warehouse).replace(warehouse.spark.createDataFrame(arrow_table))


def load(warehouse: Warehouse) -> Projection:
    """Load the stored projection."""
    vectors = to_matrix(
        table(warehouse).read().toArrow().sort_by("component")["vector"]
    )
    return Projection(vectors[0], vectors[1:])


def project(videos: DataFrame, projection: Projection) -> DataFrame:
    """Replace each ``vector`` with its PCA ``coordinates`` and ``residual``, the norm of the reconstruction error."""

    def project_batch(matrix: np.ndarray, _: pa.RecordBatch) -> list:
        centered = matrix - projection.mean
        coordinates = centered @ projection.directions.T
        return [
            to_lists(coordinates),
            np.linalg.norm(centered - coordinates @ projection.directions, axis=1),
        ]

    return map_vectors(
        videos,
        project_batch,
        "coordinates array<double>, residual double",
        drop=["vector"],
    )
