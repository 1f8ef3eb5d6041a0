"""Backtest how well the popularity rankings and quality score predict likes and shares for new user-video pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.features import popularity, relation, user_facts, video_quality
from watchloom.features.popularity import GLOBAL_SCORE, LOCAL_SCORE, WINDOWS
from watchloom.features.relation import PAIR, has_both_ids
from watchloom.operators.joins import bucketed_lookup, lookup
from watchloom.operators.ranking import rank_all
from watchloom.storage.scratch import materialize, materialize_with_metrics
from watchloom.storage.warehouse import Warehouse

OUTCOMES = ("liked", "shared")


def evaluate(snapshot: Warehouse, current_pairs: DataFrame) -> DataFrame:
    """Compute AUC per ranking and outcome on the user-video pairs added since the warehouse snapshot.

    ``auc`` is the probability that a positive pair scores higher than a negative pair, with ties counted as 0.5.
    """
    new_pairs = current_pairs.filter(has_both_ids()).join(
        relation.table(snapshot).read(), list(PAIR), "left_anti"
    )
    new_pairs, metrics = materialize_with_metrics(
        new_pairs.select(*PAIR, *OUTCOMES), size=F.count("*")
    )
    scores = _with_ranking_scores(snapshot, new_pairs)
    ranking_names = scores.drop(*new_pairs.columns).columns
    unpivoted = scores.unpivot(
        new_pairs.columns, ranking_names, "ranking", "score"
    ).dropna(subset="score")
    ranked = rank_all(
        materialize(unpivoted.withColumn("score", F.round("score", 6))),
        ["ranking"],
        ["score", *PAIR],
    )

    # Derive AUC from the rank sum of the positives (Mann-Whitney U). Tied scores get their mean rank.
    labeled = ranked.unpivot(
        ["ranking", "score", "rank"], list(OUTCOMES), "outcome", "is_positive"
    )
    score_groups = labeled.groupBy("ranking", "outcome", "score").agg(
        F.count("*").alias("pairs"),
        F.count_if("is_positive").alias("hits"),
        F.avg("rank").alias("mean_rank"),
    )
    positives = F.sum("hits").cast("double")
    negatives = F.sum("pairs") - F.sum("hits")
    u_statistic = (
        F.sum(F.col("hits") * F.col("mean_rank")) - positives * (positives + 1) / 2
    )
    auc_stats = score_groups.groupBy("ranking", "outcome").agg(
        F.sum("pairs").alias("scored_pairs"),
        F.sum("hits").alias("positives"),
        F.try_divide(u_statistic, positives * negatives).alias("auc"),
    )
    all_rankings = snapshot.spark.range(1).select(
        F.explode(F.lit(ranking_names)).alias("ranking")
    )
    test_pairs = F.lit(metrics["size"]).cast("long").alias("test_pairs")
    all_combinations = all_rankings.select(
        "ranking", F.explode(F.lit(list(OUTCOMES))).alias("outcome"), test_pairs
    )
    return all_combinations.join(auc_stats, ["ranking", "outcome"], "left").fillna(
        0, ["scored_pairs", "positives"]
    )


def _with_ranking_scores(snapshot: Warehouse, pairs: DataFrame) -> DataFrame:
    """Add one score column per ranking to the user-video pairs."""
    # Wrap the region in a struct for a null-safe join key: null struct fields compare as equal.
    region_key = F.struct("region").alias("place")
    pairs_with_region = bucketed_lookup(
        pairs, user_facts.select_regions(user_facts.table(snapshot).read()), "user_id"
    )
    rankings = {
        "video_quality_init": video_quality.table(snapshot)
        .read()
        .select("video_id", "quality_score")
    }
    for days in WINDOWS:
        global_table = popularity.global_table(snapshot, days)
        local_table = popularity.local_table(snapshot, days)
        rankings[global_table.name] = global_table.read().select(
            "video_id", GLOBAL_SCORE
        )
        rankings[local_table.name] = local_table.read().select(
            "video_id", region_key, LOCAL_SCORE
        )

    scored = pairs_with_region.select(*pairs.columns, region_key)
    for name, ranking in rankings.items():
        join_keys = ranking.columns[:-1]
        scored = lookup(
            scored, ranking.toDF(*join_keys, name), join_keys, skewed_like=pairs
        )
    return scored.select(*pairs.columns, *rankings)
