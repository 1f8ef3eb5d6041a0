"""Video, user and creator profiles with one row per entity. All joins are one-to-one."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.embeddings import index, inventory
from watchloom.features import popularity, user_facts, user_metrics, video_quality
from watchloom.functions.objects import file_uri, length_or_zero, video_id_from_uri
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse


def video_table(warehouse: Warehouse) -> Table:
    """Return the video feature table used for serving."""
    return Table(warehouse, "video_features")


def user_table(warehouse: Warehouse) -> Table:
    """Return the user feature table used for serving."""
    return Table(warehouse, "user_features")


def refresh_videos(
    warehouse: Warehouse, objects: DataFrame, embeddings: DataFrame
) -> None:
    """Rebuild the video feature table from the quality and global ranking tables, file metadata and embeddings."""
    videos = video_quality.table(warehouse).read().filter(F.isnotnull("video_id"))
    for days in popularity.WINDOWS:
        scores = (
            popularity.global_table(warehouse, days)
            .read()
            .select("video_id", popularity.GLOBAL_SCORE)
        )
        videos = videos.join(
            scores.toDF("video_id", f"popularity_{days}d"), "video_id", "left"
        )
    files = inventory.video_files(objects).withColumn("has_file", F.lit(True))
    indexable = (
        embeddings.filter(index.is_indexable())
        .select(video_id_from_uri(F.col("uri")), F.lit(True))
        .distinct()
    )
    joined = videos.join(files, "video_id", "left").join(
        indexable.toDF("video_id", "is_indexable"), "video_id", "left"
    )
    video_table(warehouse).replace(
        joined.select(
            "video_id",
            "total_impressions",
            "quality_score",
            *(f"popularity_{days}d" for days in popularity.WINDOWS),
            F.isnotnull("has_file").alias("has_file"),
            "duration_sec",
            F.isnotnull("is_indexable").alias("is_indexable"),
        )
    )


def refresh_users(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild the user feature table for all users with stored facts, metrics or both."""
    facts = (
        user_facts.table(warehouse)
        .read()
        .select(
            "user_id",
            F.lit(True).alias("has_facts"),
            "geo.region",
            "device.operating_system",
            F.col("user_ltv.sessions").alias("lifetime_sessions"),
            length_or_zero(F.array_distinct(F.array_compact("audiences.name"))).alias(
                "audience_count"
            ),
        )
    )
    metrics = user_metrics.table(warehouse).read().filter(F.isnotnull("user_id"))
    user_table(warehouse).replace(
        facts.join(metrics, "user_id", "full_outer").select(
            "user_id",
            F.isnotnull("has_facts").alias("has_facts"),
            "region",
            "operating_system",
            "lifetime_sessions",
            F.zeroifnull("audience_count").alias("audience_count"),
            F.zeroifnull("total_watches").alias("total_watches"),
            "user_like_avg",
            "user_share_avg",
            "user_watch_percentage_avg",
            F.datediff(F.lit(as_of), "last_update_timestamp").alias("idle_days"),
        )
    )


def aggregate_creator_quality(objects: DataFrame, quality: DataFrame) -> DataFrame:
    """Compute each creator's file count, total impressions, impression-weighted quality and top-scoring video."""
    posts = (
        inventory.posts(objects)
        .filter(F.isnotnull("canister_id"))
        .select("uri", "canister_id")
    )
    scored = quality.dropna(subset=["video_id", "quality_score"]).withColumn(
        "uri", file_uri(F.col("video_id"))
    )
    score = F.col("quality_score")
    impressions = F.col("total_impressions")
    sort_key = F.when(score.isNotNull(), F.struct(-F.round(score, 4), "video_id"))
    return (
        posts.join(scored, "uri", "left")
        .groupBy("canister_id")
        .agg(
            F.count("*").alias("files"),
            F.count(score).alias("scored_videos"),
            F.zeroifnull(F.sum(impressions)).alias("total_impressions"),
            F.try_divide(F.sum(score * impressions), F.sum(impressions)).alias(
                "mean_quality"
            ),
            F.min(sort_key)["video_id"].alias("best_video_id"),
        )
    )
