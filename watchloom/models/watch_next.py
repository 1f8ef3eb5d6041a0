"""Build the watch-next transition graph and rank its videos with PageRank."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.features.relation import has_both_ids
from watchloom.operators.graphs import page_rank
from watchloom.operators.joins import lookup
from watchloom.operators.sequences import consecutive_pairs
from watchloom.sources.events import watches
from watchloom.storage.scratch import materialize

MAX_WATCH_GAP = timedelta(minutes=30)


def transitions(events: DataFrame, max_gap: timedelta = MAX_WATCH_GAP) -> DataFrame:
    """Return each video-to-video transition's count, distinct user count, and share of its source's transitions."""
    watch_events = watches(events.filter(F.isnotnull("event_ts"))).filter(
        has_both_ids()
    )
    watch_pairs = consecutive_pairs(
        watch_events, ["user_id"], "event_ts", "video_id", max_gap
    )
    edges = materialize(
        watch_pairs.toDF("user_id", "video_id", "next_video_id")
        .filter("video_id != next_video_id")
        .groupBy("video_id", "next_video_id")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    # Aggregate and join: a viral video has edges to nearly every other, too many rows for one window partition.
    outgoing_totals = edges.groupBy("video_id").agg(
        F.sum("transitions").alias("leaving")
    )
    share = F.col("transitions") / F.col("leaving")
    return lookup(edges, outgoing_totals, "video_id", "inner").select(
        *edges.columns, share.alias("transition_share")
    )


def graph_rank(edges: DataFrame) -> DataFrame:
    """Compute the PageRank of every video in the output of ``transitions``."""
    weighted_edges = edges.select("video_id", "next_video_id", "transition_share").toDF(
        "source", "target", "weight"
    )
    return page_rank(materialize(weighted_edges)).toDF(
        "video_id", "in_links", "graph_rank"
    )
