"""Refresh job for the five dependent feature tables.

Each table has its own high-water mark and is published atomically. A refresh interrupted at any point is therefore
safe to rerun: completed tables find no new data, and the others catch up.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.features import (
    global_stats,
    relation,
    user_metrics,
    video_quality,
    video_stats,
)
from watchloom.operators.merge import union_all
from watchloom.sources.events import (
    filter_event_time_after,
    materialize_interactions,
    filter_received_before,
)
from watchloom.sources.inputs import EVENT_LOG
from watchloom.storage.scratch import scratch_scope
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse

LAST_TABLE = "video_quality"

# Column summed for each table's control total. Unlisted tables use total_impressions.
_CONTROL_COLUMNS = {"relation": "liked", "user_metrics": "total_watches"}
_REPLAY_WATERMARK_KEY = "replayed_through"


class RefreshResult(NamedTuple):
    """A refreshed table and its run mode: full build (``init``) or incremental merge (``merge``)."""

    table: Table
    run_mode: str


def run(
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh all five tables from the event log in ``data_dir`` and return a report with one row per table.

    Args:
        as_of: include only events received before this time.
        rebuild: rebuild every table from scratch, removing any drift from earlier merges.
    """
    events = EVENT_LOG.read(warehouse.spark, data_dir)
    received = events if as_of is None else filter_received_before(events, as_of)
    return union_all(
        _summarize_table(*result)
        for result in refresh_features(warehouse, received, rebuild=rebuild)
    )


def refresh_features(
    warehouse: Warehouse,
    events: DataFrame,
    through: str = LAST_TABLE,
    rebuild: bool = False,
) -> list[RefreshResult]:
    """Build or merge each table in dependency order, up to and including the one named ``through``."""
    steps = (
        (relation.table, partial(relation.refresh, events=events)),
        (user_metrics.table, user_metrics.refresh),
        (video_stats.table, video_stats.refresh),
        (global_stats.table, global_stats.refresh),
        (video_quality.table, video_quality.refresh),
    )
    results = []
    with warehouse.exclusive("feature_refresh"), scratch_scope(warehouse.spark):
        for open_table, refresh in steps:
            previous = open_table(warehouse)
            refresh(warehouse, rebuild=rebuild)
            results.append(
                RefreshResult(
                    open_table(warehouse),
                    "init" if rebuild or previous.mark is None else "merge",
                )
            )
            if previous.name == through:
                break
    return results


def replay(
    warehouse: Warehouse, events: DataFrame, run_times: Iterable[datetime]
) -> None:
    """Backfill missed refreshes, each using only events received before its run time. Completed runs are skipped.

    The relevant range of the event log is parsed once and reused across runs.
    """
    last_replayed = video_quality.table(warehouse).notes.get(_REPLAY_WATERMARK_KEY)
    watermark = relation.table(warehouse).mark
    missed_runs = sorted(
        time
        for time in run_times
        if last_replayed is None or time > datetime.fromisoformat(last_replayed)
    )
    if not missed_runs:
        return
    with scratch_scope(warehouse.spark):
        interactions = materialize_interactions(
            filter_received_before(
                (
                    events
                    if watermark is None
                    else filter_event_time_after(events, watermark)
                ),
                missed_runs[-1],
            )
        )
        for run_time in missed_runs:
            refresh_features(warehouse, filter_received_before(interactions, run_time))
            video_quality.table(warehouse).note(
                {_REPLAY_WATERMARK_KEY: run_time.isoformat()}
            )


def build_feature_tables(
    events: DataFrame, through: str = LAST_TABLE
) -> dict[str, DataFrame]:
    """Build the feature tables from the full event log in a temporary warehouse and return them by name."""
    return _read_tables_by_name(
        refresh_features(Warehouse.temporary(events.sparkSession), events, through)
    )


def build_and_merge_feature_tables(
    events: DataFrame, first_build: datetime, through: str = LAST_TABLE
) -> dict[str, DataFrame]:
    """Build the feature tables as of ``first_build`` in a temporary warehouse, merge once, and return them by name."""
    warehouse = Warehouse.temporary(events.sparkSession)
    refresh_features(warehouse, filter_received_before(events, first_build), through)
    return _read_tables_by_name(refresh_features(warehouse, events, through))


def _read_tables_by_name(results: Iterable[RefreshResult]) -> dict[str, DataFrame]:
    return {result.table.name: result.table.read() for result in results}


def _summarize_table(table: Table, run_mode: str) -> DataFrame:
    control_column = F.col(_CONTROL_COLUMNS.get(table.name, "total_impressions"))
    return table.read().agg(
        F.lit(table.name).alias("table_name"),
        F.lit(run_mode).alias("run_mode"),
        F.count("*").alias("row_count"),
        F.max(table.mark_column).alias("high_mark"),
        F.zeroifnull(F.sum(control_column.cast("long"))).alias("total"),
    )
