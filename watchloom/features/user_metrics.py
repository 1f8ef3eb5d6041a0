"""Per-user like, share and watch metrics, used as baselines to normalize video statistics."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.features import relation
from watchloom.functions.stats import SampleStats, pooled_mean, pooled_stddev
from watchloom.operators.merge import Assignments, MergeKey, sum_assignments, new, old
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse

# Maps each measure to its count column.
_TOTALS = {
    "like": "total_likes",
    "share": "total_shares",
    "watch_percentage": "total_watches",
}


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the user metrics table."""
    return KeyedTable(
        warehouse,
        "user_metrics",
        MergeKey(("user_id",)),
        mark_column="last_update_timestamp",
    )


def build(pairs: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and total of each measure per user from relation rows."""
    return pairs.groupBy("user_id").agg(*_aggregates())


def refresh(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Build the metrics from the stored relation, or merge in the pairs watched after the metrics watermark."""
    source = relation.table(warehouse)
    target = table(warehouse)
    if rebuild or target.mark is None:
        target.replace(build(source.read()))
    elif source.has_rows_after(target.mark):
        target.upsert(build(source.read_after(target.mark)), _on_match())


@cache
def _aggregates() -> tuple[Column, ...]:
    totals = {
        "like": F.count_if("liked"),
        "share": F.count_if("shared"),
        "watch_percentage": F.count("*"),
    }
    columns = {}
    for measure, value in relation.outcome_columns().items():
        mean, stddev = F.avg(value), F.stddev(value)
        columns |= {f"user_{measure}_avg": mean, f"user_{measure}_stddev": stddev}
        columns |= _normalized_columns(measure, mean, stddev)
        columns[_TOTALS[measure]] = totals[measure]
    columns["last_update_timestamp"] = F.max("last_watched_timestamp")
    return tuple(column.alias(name) for name, column in columns.items())


@cache
def _on_match() -> Assignments:
    """Return the update assignments for matched users.

    Rewatched pairs are counted again, null standard deviations stay null, and normalized columns lag by one merge.
    """
    assignments = sum_assignments(*_TOTALS.values())
    for measure in _TOTALS:
        mean_col, stddev_col = f"user_{measure}_avg", f"user_{measure}_stddev"
        stored, batch = (
            SampleStats(side("total_watches"), side(mean_col), side(stddev_col))
            for side in (old, new)
        )
        assignments |= {
            mean_col: pooled_mean(stored, batch),
            stddev_col: pooled_stddev(stored, batch),
        }
        assignments |= _normalized_columns(measure, stored.mean, stored.stddev)
    return assignments


def _normalized_columns(
    measure: str, mean: Column, stddev: Column
) -> dict[str, Column]:
    weight = 1 - mean
    return {
        f"user_normalized_{measure}_avg": weight * mean,
        f"user_normalized_{measure}_stddev": weight * stddev,
    }
