"""Like, share and watch rates by user location and operating system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GROUPING_SETS = ([], ["country"], ["country", "region"], ["operating_system"])
_DIMENSIONS = ("country", "region", "operating_system")


def rates_by_segment(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute rates over user-video pairs: overall, by country, by country and region, and by operating system.

    Pre-aggregating per user avoids hot keys in the join and removes the need for a distinct count of users.
    """
    user_totals = pairs.groupBy("user_id").agg(
        F.count("*").alias("user_pairs"),
        F.count_if("liked").alias("like"),
        F.count_if("shared").alias("share"),
        F.sum("mean_percentage_watched").alias("watch"),
    )
    user_attributes = facts.select(
        "user_id", "geo.country", "geo.region", "device.operating_system"
    )
    segment_level = (
        F.when(F.grouping("region") == 0, "region")
        .when(F.grouping("country") == 0, "country")
        .when(F.grouping("operating_system") == 0, "system")
        .otherwise("all")
    )
    rates = {
        f"{metric}_rate": F.sum(metric) / F.sum("user_pairs")
        for metric in ("like", "share", "watch")
    }
    return (
        user_totals.join(user_attributes, "user_id", "left")
        .groupingSets(_GROUPING_SETS, *_DIMENSIONS)
        .agg(
            segment_level.alias("segment_level"),
            F.sum("user_pairs").alias("pairs"),
            F.count("user_id").alias("users"),
            *(rate.alias(name) for name, rate in rates.items()),
        )
        .select("segment_level", *_DIMENSIONS, "pairs", "users", *rates)
    )
