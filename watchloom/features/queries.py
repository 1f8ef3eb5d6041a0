"""Query entry points for the feature jobs. Each writes its tables to a temporary warehouse and returns one of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom import timeline
from watchloom.features import (
    event_counts,
    exact_metrics,
    popularity,
    relation,
    user_facts,
    user_regions,
    watch_stats,
)
from watchloom.operators.joins import bucketed_lookup
from watchloom.plans.feature_refresh import (
    build_feature_tables,
    build_and_merge_feature_tables,
)
from watchloom.plans.nightly import refresh_viewing_tables
from watchloom.sources.events import filter_received_before
from watchloom.sources.inputs import EVENT_LOG, USER_SHARDS
from watchloom.storage.warehouse import Warehouse


def relation_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-video relation from the full event log."""
    return _build_feature_table(spark, data_dir, "relation")


def relation_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-video relation after an initial build and one merge."""
    return _merged(spark, data_dir, "relation")


def user_metrics_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user like, share and watch metrics from the full event log."""
    return _build_feature_table(spark, data_dir, "user_metrics")


def user_metrics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user like, share and watch metrics after an initial build and one merge."""
    return _merged(spark, data_dir, "user_metrics")


def video_stats_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's user-normalized rates from the full event log."""
    return _build_feature_table(spark, data_dir, "video_stats")


def video_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's user-normalized rates after an initial build and one merge."""
    return _merged(spark, data_dir, "video_stats")


def global_stats_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means and standard deviations of the video rates from the full event log."""
    return _build_feature_table(spark, data_dir, "global_stats")


def global_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means and standard deviations of the video rates after an initial build and one merge."""
    return _merged(spark, data_dir, "global_stats")


def video_quality_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's quality score from the full event log."""
    return _build_feature_table(spark, data_dir, "video_quality")


def video_quality_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's quality score after an initial build and one merge."""
    return _merged(spark, data_dir, "video_quality")


def global_popular_l7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos watched in the last 7 days with their shifted z-scores, most popular first."""
    return _global_popular(spark, data_dir, popularity.WEEK_DAYS)


def global_popular_l90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos watched in the last 90 days with their raw z-scores, most popular first."""
    return _global_popular(spark, data_dir, popularity.QUARTER_DAYS)


def local_popular_l7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos watched in the last 7 days per region, most popular first."""
    return _local_popular(spark, data_dir, popularity.WEEK_DAYS)


def local_popular_l90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos watched in the last 90 days per region, most popular first."""
    return _local_popular(spark, data_dir, popularity.QUARTER_DAYS)


def user_facts_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest profile across all exports."""
    warehouse = Warehouse.temporary(spark)
    user_facts.refresh(
        warehouse, USER_SHARDS.read(spark, data_dir), timeline.AS_OF.date()
    )
    return user_facts.table(warehouse).read()


def user_facts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user facts after an initial build from the earlier exports and one nightly update."""
    return _facts_before_and_after(spark, data_dir)[1]


def relation_facts_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the relation with user facts from before and after the nightly update, using bucketed joins."""
    facts_before, facts_after = _facts_before_and_after(spark, data_dir)
    pairs = relation_init(spark, data_dir).select(
        *relation.PAIR, "liked", "mean_percentage_watched"
    )
    profile = F.struct("geo.region", "last_updated_date")
    joined = bucketed_lookup(
        pairs, facts_before.select("user_id", profile.alias("earlier")), "user_id"
    )
    joined = bucketed_lookup(
        joined,
        facts_after.select("user_id", profile.alias("present")),
        "user_id",
        skewed_like=pairs,
    )
    return joined.select(
        *pairs.columns,
        F.isnotnull("earlier").alias("had_facts"),
        F.isnotnull("present").alias("has_facts"),
        F.col("earlier.region").alias("region_before"),
        "present.*",
    )


def user_region_checked_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user regions and per-row outcomes after upserting the latest exports without deduplication."""
    warehouse = Warehouse.temporary(spark)
    shards = USER_SHARDS.read(spark, data_dir)
    in_initial_build = F.col("shard_date") < timeline.FIRST_FACTS_BUILD
    user_regions.table(warehouse).replace(
        user_facts.select_regions(user_facts.build(shards.filter(in_initial_build)))
    )
    user_regions.checked_upsert(
        warehouse, user_facts.select_regions(shards.filter(~in_initial_build))
    )
    return user_regions.table(warehouse).read()


def event_counts_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per event name for the 100 most recent dates, newest first."""
    warehouse = Warehouse.temporary(spark)
    event_counts.refresh(
        warehouse, EVENT_LOG.read(spark, data_dir), timeline.AS_OF.date()
    )
    return (
        event_counts.table(warehouse).read().orderBy(F.desc("event_date"), "event_name")
    )


def event_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts after an initial build at noon and the next nightly run, which recomputes that day."""
    warehouse = Warehouse.temporary(spark)
    events = EVENT_LOG.read(spark, data_dir)
    first_run = timeline.FIRST_COUNTS_BUILD
    event_counts.refresh(
        warehouse, filter_received_before(events, first_run), first_run.date()
    )
    event_counts.refresh(warehouse, events, timeline.AS_OF.date())
    return event_counts.table(warehouse).read()


def event_counts_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections to stored daily counts from backfilling events received in the last week."""
    return event_counts.backfill(
        Warehouse.temporary(spark),
        EVENT_LOG.read(spark, data_dir),
        timeline.LAST_WEEK_START,
    )


def user_metrics_exact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user metrics after three incremental runs by arrival time. The result matches a full rebuild."""
    warehouse = Warehouse.temporary(spark)
    events = EVENT_LOG.read(spark, data_dir)
    for run_time in timeline.ARRIVAL_RUNS:
        exact_metrics.refresh(warehouse, filter_received_before(events, run_time))
    exact_metrics.refresh(warehouse, events)
    return exact_metrics.table(warehouse).read()


def pooled_watch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's all-time watch statistics, pooled from the stored daily statistics."""
    daily_stats = watch_stats.daily_table(Warehouse.temporary(spark))
    daily_stats.replace(watch_stats.build_daily(EVENT_LOG.read(spark, data_dir)))
    return watch_stats.pool_days(daily_stats.read())


def _build_feature_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return build_feature_tables(EVENT_LOG.read(spark, data_dir), through=table_name)[
        table_name
    ]


def _merged(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return build_and_merge_feature_tables(
        EVENT_LOG.read(spark, data_dir), timeline.FIRST_BUILD, through=table_name
    )[table_name]


def _facts_before_and_after(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse.temporary(spark)
    shards = USER_SHARDS.read(spark, data_dir)
    first_run = timeline.FIRST_FACTS_BUILD
    user_facts.refresh(
        warehouse, shards.filter(F.col("shard_date") < first_run), first_run
    )
    facts_before = user_facts.table(warehouse).read()
    user_facts.refresh(warehouse, shards, timeline.AS_OF.date())
    return facts_before, user_facts.table(warehouse).read()


def _global_popular(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    relation.refresh(warehouse, EVENT_LOG.read(spark, data_dir))
    popularity.refresh_global(warehouse, timeline.AS_OF, days)
    return (
        popularity.global_table(warehouse, days)
        .read()
        .orderBy(F.desc(popularity.GLOBAL_SCORE), "video_id")
    )


def _local_popular(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    refresh_viewing_tables(warehouse, data_dir, timeline.AS_OF)
    popularity.refresh_local(warehouse, timeline.AS_OF, days)
    ranking = popularity.local_table(warehouse, days).read()
    return ranking.orderBy(F.desc("region"), F.desc(popularity.LOCAL_SCORE), "video_id")
