"""Data quality metrics for the daily user exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.features import user_facts


def daily_check(shards: DataFrame) -> DataFrame:
    """Count rows, distinct users, non-null regions, non-null churn scores and invalid dates per export."""
    return (
        user_facts.with_parsed_dates(shards)
        .groupBy("shard_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.count("geo.region").alias("with_region"),
            F.count("predictions.churn_score_7d").alias("with_churn_score"),
            F.count_if(F.isnull("last_updated_date")).alias("invalid_dates"),
        )
    )
