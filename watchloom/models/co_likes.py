"""Item-to-item video similarity based on co-likes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.operators.graphs import connected_components
from watchloom.operators.overlap import top_similar_items
from watchloom.storage.scratch import materialize

MAX_SIMILAR_VIDEOS = 10
MUTUAL_TOP_K = 3


def find_similar_videos(likes: DataFrame, limit: int = MAX_SIMILAR_VIDEOS) -> DataFrame:
    """Return each video's top neighbors by Jaccard similarity of their likers, requiring at least two in common."""
    similar_videos = top_similar_items(
        materialize(likes.select("user_id", "video_id").toDF("owner", "item")), limit
    )
    return similar_videos.toDF(
        "video_id", "list_position", "related_video_id", "co_likers", "jaccard"
    )


def group_mutual_neighbors(
    similar_videos: DataFrame, top_k: int = MUTUAL_TOP_K
) -> DataFrame:
    """Return the connected components of mutual ``top_k`` neighbors in the output of ``find_similar_videos``."""
    endpoints = ("video_id", "related_video_id")
    edge_counts = (
        similar_videos.filter(F.col("list_position") <= top_k)
        .groupBy(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .count()
    )
    mutual_edges = materialize(edge_counts.filter(F.col("count") == 2).drop("count"))
    return connected_components(mutual_edges).toDF("video_id", "group_id", "group_size")
