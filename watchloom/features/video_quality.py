"""Per-video quality scores, based on the z-scores of like, share and watch rates against the global statistics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from watchloom.features import global_stats, video_stats
from watchloom.operators.merge import Assignments, MergeKey, old
from watchloom.storage.tables import KeyedTable
from watchloom.storage.warehouse import Warehouse

# Lower bound on the standard deviation, so a nearly constant rate does not produce extreme z-scores.
MIN_DEVIATION = 0.01
# Shifts z-scores well above zero before they are multiplied. An average video scores SCORE_OFFSET ** 2.
SCORE_OFFSET = 120


class _Measure(NamedTuple):
    name: str
    rate: str
    z_score: str


_MEASURES = (
    _Measure("like", "like_percentage_un", "normalized_like_perc"),
    _Measure("share", "share_percentage_un", "normalized_share_perc"),
    _Measure("watch_percentage", "watch_percentage_un", "normalized_watch_perc"),
)
_Z_SCORES = [measure.z_score for measure in _MEASURES]


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the video quality table."""
    return KeyedTable(
        warehouse,
        "video_quality",
        MergeKey(("video_id",)),
        mark_column="last_update_timestamp",
    )


def build(videos: DataFrame, baseline: Row) -> DataFrame:
    """Compute rates, z-scores and quality scores from video statistics. ``baseline`` is the global statistics row."""
    rates = {measure: F.col(video_stats.RATES[measure.name]) for measure in _MEASURES}
    return videos.select(
        "video_id",
        *(rate.alias(measure.rate) for measure, rate in rates.items()),
        *(
            _z_score(rate, measure, baseline).alias(measure.z_score)
            for measure, rate in rates.items()
        ),
        "total_impressions",
        "last_update_timestamp",
    ).withColumn("quality_score", quality_score(*map(F.col, _Z_SCORES)))


def refresh(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Score all stored video statistics, or merge in those updated after the watermark."""
    source = video_stats.table(warehouse)
    target = table(warehouse)
    baseline_table = global_stats.table(warehouse)
    if rebuild or target.mark is None:
        target.replace(build(source.read(), baseline_table.read().first()))
    elif source.has_rows_after(target.mark):
        baseline = baseline_table.read().first()
        batch = build(source.read_after(target.mark), baseline).fillna(0.0, _Z_SCORES)
        target.upsert(batch, _on_match(baseline))


def quality_score(like_z: Column, share_z: Column, watch_z: Column) -> Column:
    """Shift the z-scores by ``SCORE_OFFSET`` and return three times their product divided by their sum."""
    like, share, watch = (z + SCORE_OFFSET for z in (like_z, share_z, watch_z))
    return F.try_divide(3 * like * share * watch, like + share + watch)


def _on_match(baseline: Row) -> Assignments:
    """Return the update assignments for matched videos.

    Z-scores are computed from the pre-merge rates, and the quality score from the pre-merge z-scores.
    """
    return {
        **video_stats.weighted_by_impressions(*(measure.rate for measure in _MEASURES)),
        **{
            measure.z_score: F.zeroifnull(
                _z_score(old(measure.rate), measure, baseline)
            )
            for measure in _MEASURES
        },
        "quality_score": quality_score(*map(old, _Z_SCORES)),
    }


def _z_score(rate: Column, measure: _Measure, baseline: Row) -> Column:
    mean, stddev = (
        baseline[name] for name in global_stats.MEAN_STDDEV_COLUMNS[measure.name]
    )
    if stddev is None:
        return F.lit(None).cast("double")
    return (rate - mean) / max(stddev, MIN_DEVIATION)
