"""Charts derived from the popularity rankings: regional top videos, trending videos and daily history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchloom.embeddings.inventory import video_files
from watchloom.features import popularity, relation
from watchloom.features.popularity import GLOBAL_SCORE, LOCAL_SCORE, best_first
from watchloom.functions.times import date_range, midnight
from watchloom.operators.merge import union_all
from watchloom.operators.ranking import rank_all, top_per_group
from watchloom.sources.events import interactions, filter_received_before, received_date
from watchloom.storage.scratch import materialize
from watchloom.storage.tables import DailyTable
from watchloom.storage.warehouse import Warehouse

REGION_CHART_SIZE = 50
DAILY_CHART_SIZE = 100


def top_videos_by_region(
    local_ranking: DataFrame, objects: DataFrame, top_n: int = REGION_CHART_SIZE
) -> DataFrame:
    """Return the top videos per region with their post metadata. Videos without a post are retained."""
    top = top_per_group(
        local_ranking.filter(F.isnotnull("video_id")),
        ["region"],
        best_first(LOCAL_SCORE),
        top_n,
    )
    return top.join(video_files(objects), "video_id", "left").select(
        "region",
        "list_position",
        "video_id",
        F.col(LOCAL_SCORE).alias("score"),
        "post_id",
        "canister_id",
    )


def find_trending_videos(
    week_ranking: DataFrame, quarter_ranking: DataFrame
) -> DataFrame:
    """Return videos in both global rankings, with their percentile rank gain from the 90-day to the 7-day ranking."""
    rankings = {"7d": week_ranking, "90d": quarter_ranking}
    labeled_dfs = [
        df.select(F.lit(days).alias("days"), "video_id", GLOBAL_SCORE)
        for days, df in rankings.items()
    ]
    ranked = rank_all(
        union_all(labeled_dfs).dropna(), ["days"], best_first(GLOBAL_SCORE)
    )
    rank = F.col("rank")
    video_ranks = ranked.groupBy("video_id").agg(
        *(
            F.max(F.when(F.col("days") == days, value)).alias(f"{name}_{days}")
            for name, value in (("rank", rank), ("depth", rank / F.col("group_size")))
            for days in rankings
        )
    )
    percentile_gain = F.col("depth_90d") - F.col("depth_7d")
    return video_ranks.dropna().select(
        "video_id", "rank_7d", "rank_90d", percentile_gain.alias("rise")
    )


def history_table(warehouse: Warehouse) -> DailyTable:
    """Return the table of daily snapshots of the weekly chart."""
    return DailyTable(warehouse, "popularity_history", "as_of_date")


def backfill_history(
    warehouse: Warehouse,
    events: DataFrame,
    start: date,
    end: date,
    top_n: int = DAILY_CHART_SIZE,
) -> None:
    """Backfill the chart as of midnight on each date in the range, leaving other dates unchanged."""
    rates = materialize(
        popularity.video_rates(
            _point_in_time_weekly_pairs(events, start, end), within="as_of_date"
        )
    )
    scored = popularity.score_videos(rates, within="as_of_date").dropna(
        subset=["video_id", "score"]
    )
    charts = top_per_group(scored, ["as_of_date"], best_first("score"), top_n)
    snapshots = charts.select("as_of_date", "list_position", "video_id", "score")
    history_table(warehouse).replace_dates(snapshots, date_range(start, end))


def _point_in_time_weekly_pairs(events: DataFrame, start: date, end: date) -> DataFrame:
    """Build point-in-time relation rows for each ``as_of_date``'s trailing week in a single pass over the log.

    Events are aggregated by user-video pair and the date they first become visible, then rolled into running totals.
    """
    visible_from = F.greatest(F.date_add(received_date(), 1), F.lit(start)).alias(
        "visible_from"
    )
    grouped_events = interactions(
        filter_received_before(events, midnight(end))
    ).groupBy(*relation.PAIR, visible_from)
    cumulative_window = Window.partitionBy(*relation.PAIR).orderBy("visible_from")
    running_totals = grouped_events.agg(*relation.pair_totals()).select(
        *relation.PAIR,
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in relation.SUMMED_TOTALS
        ),
        *(
            F.max(name).over(cumulative_window).alias(name)
            for name in relation.LARGEST_TOTALS
        ),
        "visible_from",
        F.date_sub(F.lead("visible_from").over(cumulative_window), 1).alias(
            "visible_until"
        ),
    )
    in_window_until = F.col("last_watched_timestamp") + timedelta(
        days=popularity.WEEK_DAYS
    )
    valid_until = F.least("visible_until", in_window_until.cast("date"), F.lit(end))
    pairs = relation.from_totals(running_totals, "visible_from", "visible_until")
    active_pairs = pairs.filter(
        in_window_until.isNotNull() & (F.col("visible_from") <= valid_until)
    )
    return active_pairs.withColumn(
        "as_of_date", F.explode(F.sequence("visible_from", valid_until))
    )
