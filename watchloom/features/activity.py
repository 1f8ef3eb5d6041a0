"""Additive watch, like and share counts that can be pre-aggregated and rolled up later."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchloom.sources.events import LIKE, SHARE, WATCH, is_event

COUNT_COLUMNS = ("watches", "likes", "shares")
TOTAL_COLUMNS = (*COUNT_COLUMNS, "percentage_sum")


def totals() -> list[Column]:
    """Return aggregate expressions that compute ``TOTAL_COLUMNS`` from ``sources.events.interactions`` rows."""
    counts = [
        F.count_if(is_event(event)).alias(name)
        for event, name in zip((WATCH, LIKE, SHARE), COUNT_COLUMNS, strict=True)
    ]
    return [*counts, F.zeroifnull(F.sum("percentage_watched")).alias("percentage_sum")]


def sum_totals() -> list[Column]:
    """Return aggregate expressions that sum the partial results of ``totals``."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def mean_fraction() -> Column:
    """Return the mean fraction watched for a row of ``totals``, or null if it has no watches."""
    return (F.try_divide("percentage_sum", "watches") / 100).alias("mean_fraction")
