"""Daily engagement funnel and weekly retention. Events are pre-aggregated to one row per user and day or week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchloom.sources.events import (
    INTERACTION_EVENTS,
    LIKE,
    SHARE,
    event_date,
    is_event,
    is_watch,
    watches,
    with_payload,
)

_FUNNEL_STAGES = ("watching_users", "liking_users", "sharing_users")


def daily_funnel(events: DataFrame) -> DataFrame:
    """Count the users per date who were active, were new, watched a video, also liked it, and also shared it."""
    valid_events = with_payload(events.filter(F.isnotnull("event_ts"))).filter(
        F.isnotnull("user_id")
    )
    video_id = F.when(
        F.col("event").isin(*INTERACTION_EVENTS), F.col("video_id")
    ).alias("video_id")
    interaction_flags = valid_events.groupBy("user_id", event_date(), video_id).agg(
        F.bool_or(is_watch()).alias("watched"),
        F.bool_or(is_event(LIKE)).alias("liked"),
        F.bool_or(is_event(SHARE)).alias("shared"),
    )
    watched = F.col("watched")
    liked = watched & F.col("liked") & F.isnotnull("video_id")
    stages_passed = (
        F.when(liked & F.col("shared"), 3).when(liked, 2).when(watched, 1).otherwise(0)
    )
    user_days = interaction_flags.groupBy("user_id", "event_date").agg(
        F.max(stages_passed).alias("stages_passed")
    )
    return (
        user_days.withColumn(
            "first_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .groupBy("event_date")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("event_date") == F.col("first_date")).alias("new_users"),
            *(
                F.count_if(F.col("stages_passed") >= stage).alias(name)
                for stage, name in enumerate(_FUNNEL_STAGES, start=1)
            ),
        )
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly viewer retention, with cohorts defined by the week of first watch. Weeks start on Monday."""
    watch_events = watches(events.filter(F.isnotnull("event_ts"))).filter(
        F.isnotnull("user_id")
    )
    active_weeks = watch_events.groupBy("user_id").agg(
        F.collect_set(F.trunc(event_date(), "week")).alias("weeks")
    )
    user_weeks = active_weeks.select(
        F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    retention_counts = user_weeks.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("retained_users")
    )
    # Every user is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_users = F.max("retained_users").over(Window.partitionBy("cohort_week"))
    return retention_counts.select(
        "cohort_week",
        "weeks_later",
        cohort_users.alias("cohort_users"),
        "retained_users",
        (F.col("retained_users") / cohort_users).alias("retention"),
    )
