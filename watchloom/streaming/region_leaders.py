"""Rank the most watched videos per region and day by joining the event stream with user facts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchloom.features import user_facts
from watchloom.operators.joins import bucketed_lookup
from watchloom.operators.merge import MergeKey, sum_assignments
from watchloom.operators.ranking import top_per_group
from watchloom.sources.events import event_date, watches
from watchloom.storage.scratch import materialize_with_metrics
from watchloom.storage.tables import DailyTable
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import batches

TOP_N = 10

_RANKING_KEY = ("event_date", "region")


def table(warehouse: Warehouse) -> DailyTable:
    """Return the table of top videos per date and region."""
    return DailyTable(warehouse, "region_leaders", "event_date")


def counts_table(warehouse: Warehouse) -> DailyTable:
    """Return the table of watch counts per date and region. It tracks every video, since any may reach the top N."""
    key = MergeKey((*_RANKING_KEY, "video_id"), nulls_match=True)
    return DailyTable(warehouse, "region_watch_counts", "event_date", key)


def start(
    warehouse: Warehouse, events: DataFrame, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates the watch counts and rankings."""
    valid_watches = (
        watches(events)
        .select("user_id", "video_id", event_date())
        .dropna(subset=["video_id", "event_date"])
    )
    return batches.start(
        warehouse, "region_leaders", valid_watches, partial(apply, facts=facts), every
    )


def apply(warehouse: Warehouse, batch: batches.MicroBatch, facts: DataFrame) -> None:
    """Update the watch counts and recompute the rankings for the dates in the batch."""
    watch_counts = counts_table(warehouse)
    batch_counts = batch.rows.groupBy(*batch.rows.columns).count()
    batch_counts, metrics = materialize_with_metrics(
        batch_counts, dates=F.collect_set("event_date").cast("array<string>")
    )
    enriched_df = bucketed_lookup(
        batch_counts, user_facts.select_regions(facts), "user_id"
    )
    batch.upsert(
        watch_counts,
        enriched_df.groupBy(*watch_counts.key.columns).agg(
            F.sum("count").alias("watches")
        ),
        sum_assignments("watches"),
    )

    top_videos = top_per_group(
        watch_counts.read_dates(metrics["dates"]),
        _RANKING_KEY,
        [F.desc("watches"), "video_id"],
        TOP_N,
    )
    table(warehouse).replace_dates(
        top_videos.select(*_RANKING_KEY, "list_position", "video_id", "watches"),
        metrics["dates"],
    )
