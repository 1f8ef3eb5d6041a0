"""Estimate each video's watched fraction, controlling for user effects.

A pair's watched fraction is modelled as the global mean plus a user effect plus a video effect, with a ridge
penalty on all effects. With one side's effects fixed, the optimal effects for the other are regularized means of the
residuals, so the fit alternates between two aggregations (alternating least squares).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.features.relation import PAIR, has_both_ids
from watchloom.operators import fixed_point
from watchloom.operators.joins import repeated_lookup
from watchloom.storage.scratch import materialize_with_metrics

# Shrink each user or video effect by adding this many pseudo-observations with zero residual.
PENALTY = 5.0
TOLERANCE = 1e-4


def fit(
    pairs: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each video's viewer count, raw mean watched fraction, and estimated fraction for an average viewer."""
    examples = pairs.filter(has_both_ids()).select(
        *PAIR, F.col("mean_percentage_watched").alias("fraction")
    )
    examples, metrics = materialize_with_metrics(
        examples, mean=F.zeroifnull(F.avg("fraction"))
    )
    mean = metrics["mean"]
    regularized_count = F.count("*") + penalty
    optimal_effect = (
        F.sum(F.col("fraction") - mean - F.col("value")) / regularized_count
    ).alias("value")

    with repeated_lookup(examples, "video_id") as join_on_video, repeated_lookup(
        examples, "user_id"
    ) as join_on_user:

        def update_effects(video_effects: DataFrame) -> DataFrame:
            user_effects = (
                join_on_video(video_effects.toDF("video_id", "value"))
                .groupBy("user_id")
                .agg(optimal_effect)
            )
            return join_on_user(user_effects).groupBy("video_id").agg(optimal_effect)

        # A video's ``echo`` is its error after one iteration if every video effect starts off by 1. The maximum is
        # the contraction factor, which converts a bound on the last update into a bound on the remaining error.
        user_shrinkage = examples.groupBy("user_id").agg(
            (F.count("*") / regularized_count).alias("echo")
        )
        videos = (
            join_on_user(user_shrinkage)
            .groupBy("video_id")
            .agg(
                F.count("*").alias("viewers"),
                F.avg("fraction").alias("raw_fraction"),
                (F.sum("echo") / regularized_count).alias("echo"),
                (F.sum(F.col("fraction") - mean) / regularized_count).alias("value"),
            )
        )
        videos, metrics = materialize_with_metrics(
            videos, echo=F.zeroifnull(F.max("echo"))
        )
        initial_effects = videos.select("video_id", "value").toDF("key", "value")
        effects = fixed_point.solve(
            initial_effects, update_effects, absolute=tolerance * (1 - metrics["echo"])
        )

    adjusted = effects.select(
        F.col("key").alias("video_id"),
        (F.col("value") + mean).alias("adjusted_fraction"),
    )
    return videos.select("video_id", "viewers", "raw_fraction").join(
        adjusted, "video_id"
    )
