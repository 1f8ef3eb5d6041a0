"""Event log semantics: payload parsing and the definitions of watch, like and share events.

Partition large logs by ``event_day``, ``received_day`` or both (see ``append_partitioned_by_day``) so that the time
filters can prune partitions. On an unpartitioned log they return the same rows but require a full scan.
"""

import operator
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions import json_text
from watchloom.functions.times import timestamp
from watchloom.operators.sizing import repartition_if_small
from watchloom.sources.inputs import EVENT_LOG
from watchloom.storage.scratch import materialize

WATCH = "video_duration_watched"
LIKE = "like_video"
SHARE = "share_video"
INTERACTION_EVENTS = (WATCH, LIKE, SHARE)

MAX_PERCENTAGE = 100
LATENESS_THRESHOLD = timedelta(hours=1)

# Maps each timestamp column to its optional date partition column.
_DAY_COLUMNS = {"event_ts": "event_day", "received_at": "received_day"}


def append_partitioned_by_day(events: DataFrame, data_dir: str) -> None:
    """Append events to the log in ``data_dir``, partitioned by event date and received date."""
    rebalanced = events.withColumns(_day_partition_columns()).hint(
        "rebalance", *map(F.col, _DAY_COLUMNS.values())
    )
    rebalanced.write.parquet(
        EVENT_LOG.path(data_dir), mode="append", partitionBy=list(_DAY_COLUMNS.values())
    )


def materialize_interactions(events: DataFrame) -> DataFrame:
    """Materialize ``interactions``, sorted by day within partitions, for jobs that scan them repeatedly."""
    return materialize(
        interactions(events)
        .withColumns(_day_partition_columns())
        .sortWithinPartitions(*_DAY_COLUMNS.values())
    )


def filter_received_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events received before ``cutoff``, i.e. those visible to a run at that time."""
    return _filter_by_time(events, "received_at", cutoff, operator.lt, operator.le)


def filter_received_since(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events received at or after ``cutoff``, i.e. those not yet visible to a run at that time."""
    return _filter_by_time(events, "received_at", cutoff, operator.ge, operator.ge)


def filter_event_time_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events with an event time before ``cutoff``, regardless of arrival time."""
    return _filter_by_time(events, "event_ts", cutoff, operator.lt, operator.le)


def filter_event_time_after(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events with an event time after ``cutoff``, regardless of arrival time."""
    return _filter_by_time(events, "event_ts", cutoff, operator.gt, operator.ge)


def filter_event_dates(events: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return events whose event date is in ``dates``."""
    date_col = F.col("event_day") if "event_day" in events.columns else event_date()
    return events.filter(date_col.isin(list(dates)))


def with_payload(events: DataFrame) -> DataFrame:
    """Add ``user_id``, ``video_id``, ``percentage_watched`` and ``is_well_formed``. Malformed payloads yield nulls."""
    parsed, members, fields = _payload_parsing_columns()
    return (
        repartition_if_small(events, "params")
        .select("*", parsed)
        .select("*", members)
        .select(*events.columns, fields)
    )


def watches(events: DataFrame) -> DataFrame:
    """Return watch events with their parsed payload fields."""
    return interactions(events, (WATCH,))


def interactions(
    events: DataFrame, event_names: tuple[str, ...] = INTERACTION_EVENTS
) -> DataFrame:
    """Return watch, like and share events with their payload fields. ``percentage_watched`` is set only for watches."""
    filtered = events.filter(F.col("event").isin(*event_names))
    parsed = with_payload(filtered) if "params" in events.columns else filtered
    return parsed.filter(is_watch() | ~is_event(WATCH)).select(
        "event",
        "user_id",
        "video_id",
        F.when(is_event(WATCH), F.col("percentage_watched")).alias(
            "percentage_watched"
        ),
        "event_ts",
        "received_at",
    )


def is_event(name: str) -> Column:
    """Return whether the event name matches ``name`` exactly."""
    return F.col("event") == name


def is_watch() -> Column:
    """Return whether a ``with_payload`` row is a watch event with a numeric percentage of at most 100."""
    return is_event(WATCH) & (F.col("percentage_watched") <= MAX_PERCENTAGE)


def is_late() -> Column:
    """Return whether an event arrived more than an hour after its event time, or null if a timestamp is missing."""
    return F.col("received_at") > F.col("event_ts") + LATENESS_THRESHOLD


def event_date() -> Column:
    """Return the UTC date on which the event occurred."""
    return F.col("event_ts").cast("date").alias("event_date")


def received_date() -> Column:
    """Return the UTC date on which the event was received."""
    return F.col("received_at").cast("date").alias("received_date")


def _day_partition_columns() -> dict[str, Column]:
    return {
        day_col: F.col(ts_col).cast("date") for ts_col, day_col in _DAY_COLUMNS.items()
    }


def _filter_by_time(
    events: DataFrame, ts_col: str, cutoff: datetime, ts_op: Callable, day_op: Callable
) -> DataFrame:
    if _DAY_COLUMNS[ts_col] in events.columns:
        events = events.filter(
            day_op(F.col(_DAY_COLUMNS[ts_col]), timestamp(cutoff).cast("date"))
        )
    return events.filter(ts_op(F.col(ts_col), timestamp(cutoff)))


@cache
def _payload_parsing_columns() -> tuple[Column, Column, Column]:
    params = F.col("params")
    members = F.col("_members")
    parsed = json_text.parse(params, ("user_id", "video_id", "percentage_watched"))
    fields = F.struct(
        json_text.as_scalar(members["user_id"], params, "user_id").alias("user_id"),
        json_text.as_scalar(members["video_id"], params, "video_id").alias("video_id"),
        json_text.as_number(members["percentage_watched"]).alias("percentage_watched"),
        members.isNotNull().alias("is_well_formed"),
    )
    # Catalyst inlines a projected expression into every filter that references it, but never inlines generator output.
    # Generating the fields from a single-element array therefore ensures each payload is parsed only once.
    return (
        parsed.alias("_parsed"),
        json_text.members(F.col("_parsed")).alias("_members"),
        F.inline(F.array(fields)),
    )
