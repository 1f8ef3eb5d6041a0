"""Segment active users by their watch, like and share behavior."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.operators import kmeans
from watchloom.operators.standardize import standardize
from watchloom.storage.scratch import materialize_with_metrics

N_SEGMENTS = 8
# Averages over fewer watches are too noisy to characterize a user.
MIN_WATCHES = 5

_FEATURE_COLUMNS = (
    "user_like_avg",
    "user_share_avg",
    "user_watch_percentage_avg",
    "log_watches",
)


def segment(user_metrics: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Run k-means on four standardized features and return each active user's segment and distance to its centroid."""
    active_users = user_metrics.filter(
        F.isnotnull("user_id") & (F.col("total_watches") >= MIN_WATCHES)
    )
    z_score_columns = {f"{feature}_z": feature for feature in _FEATURE_COLUMNS}
    standardized = standardize(
        active_users.withColumn("log_watches", F.log("total_watches")), z_score_columns
    )
    # Round so that floating-point summation order in the means cannot change the segments.
    vector = F.array(
        *(F.round(F.zeroifnull(column), 7) for column in z_score_columns)
    ).alias("vector")
    points, metrics = materialize_with_metrics(
        standardized.select("user_id", "total_watches", vector), size=F.count("*")
    )
    assignments = kmeans.with_center_distance(
        kmeans.cluster(points, metrics["size"], n_segments)
    )
    return assignments.select(
        "user_id", "total_watches", F.col("cell").alias("segment"), "center_distance"
    )
