"""User region history (SCD Type 2) and point-in-time engagement by region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchloom.features import activity, user_facts
from watchloom.sources.events import event_date, interactions


def history(shards: DataFrame) -> DataFrame:
    """Return one row per continuous period a user spent in a region, from ``valid_from`` to ``valid_to`` (exclusive).

    Each window partition holds at most one row per calendar day.
    """
    dated_shards = user_facts.with_parsed_dates(shards).filter(
        F.isnotnull("last_updated_date")
    )
    updates = dated_shards.groupBy(
        "user_id", F.col("last_updated_date").alias("valid_from")
    ).agg(F.max_by("geo.region", "shard_date").alias("region"))
    user_window = Window.partitionBy("user_id")
    ordered_window = user_window.orderBy("valid_from")
    numbered_updates = updates.withColumns(
        {
            "number": F.row_number().over(ordered_window),
            "after_last": F.count("*").over(user_window) + 1,
            "has_moved": ~F.col("region").eqNullSafe(
                F.lag("region").over(ordered_window)
            ),
        }
    )
    return numbered_updates.filter("number = 1 OR has_moved").select(
        "user_id",
        "valid_from",
        F.lead("valid_from").over(ordered_window).alias("valid_to"),
        "region",
        (
            F.coalesce(F.lead("number").over(ordered_window), "after_last")
            - F.col("number")
        ).alias("updates"),
    )


def daily_engagement(events: DataFrame, region_history: DataFrame) -> DataFrame:
    """Count watches, likes, shares and viewers per date and region, using a point-in-time join to ``history``.

    Events are pre-aggregated per user and day so that highly active accounts do not skew the join.
    """
    interaction_events = interactions(events.filter(F.isnotnull("event_ts")))
    user_days = interaction_events.groupBy("user_id", event_date()).agg(
        *activity.totals()
    )
    day = F.col("event_date")
    join_condition = (
        (F.col("days.user_id") == F.col("stays.user_id"))
        & (day >= F.col("valid_from"))
        & (F.isnull("valid_to") | (day < F.col("valid_to")))
    )
    is_viewer = F.isnotnull("days.user_id") & (F.col("watches") > 0)
    return (
        user_days.alias("days")
        .join(region_history.alias("stays"), join_condition, "left")
        .groupBy("event_date", "region")
        .agg(*activity.sum_totals(), F.count_if(is_viewer).alias("viewers"))
        .select(
            "event_date",
            "region",
            *activity.COUNT_COLUMNS,
            "viewers",
            activity.mean_fraction()
        )
    )
