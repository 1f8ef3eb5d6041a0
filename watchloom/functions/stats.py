"""Statistical column expressions. Undefined results are null, never an error or NaN."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard deviations below this threshold are floating-point noise and are treated as zero.
STDDEV_EPSILON = 1e-12


class SampleStats(NamedTuple):
    """Summary statistics of a sample."""

    size: Column
    mean: Column
    stddev: Column | None = None


def pooled_mean(left: SampleStats, right: SampleStats) -> Column:
    """Return the mean of two combined samples."""
    return F.try_divide(
        left.mean * left.size + right.mean * right.size, left.size + right.size
    )


def pooled_stddev(left: SampleStats, right: SampleStats) -> Column:
    """Return the sample standard deviation of two combined samples, or null if either stddev is null."""
    total_size = left.size + right.size
    ss_within = (left.size - 1) * left.stddev**2 + (right.size - 1) * right.stddev**2
    ss_between = (
        F.try_divide(left.size, total_size) * right.size * (left.mean - right.mean) ** 2
    )
    return F.nanvl(
        F.sqrt(F.try_divide(ss_within + ss_between, total_size - 1)), F.lit(None)
    )


def z_score(
    value: Column, mean: Column, stddev: Column, fallback_stddev: float | None = None
) -> Column:
    """Return the z-score of a value, using ``fallback_stddev`` when ``stddev`` is null or zero."""
    return (value - mean) / F.when(stddev >= STDDEV_EPSILON, stddev).otherwise(
        fallback_stddev
    )


def strict_least(left: Column, right: Column) -> Column:
    """Return the smaller value, or null if either is null. Spark's ``least`` would skip the null."""
    return F.when(left <= right, left).when(left > right, right)


def as_scalar_subquery(df: DataFrame) -> Column:
    """Convert a single-row DataFrame to a struct-valued scalar subquery. Spark fails if it has multiple rows."""
    return df.select(F.struct(*df.columns)).scalar()
