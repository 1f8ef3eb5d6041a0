"""Video popularity over a trailing window, globally and per viewer region.

The score is the harmonic mean of a video's like and watch z-scores after both are shifted so that the smaller
is 1. It therefore lies between 1 and 2, and it grows with the gap between the two z-scores, not their level.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.features import relation, user_facts
from watchloom.functions.stats import strict_least
from watchloom.functions.times import timestamp
from watchloom.operators.joins import bucketed_lookup
from watchloom.operators.standardize import standardize
from watchloom.storage.scratch import materialize
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse

WEEK_DAYS = 7
QUARTER_DAYS = 90
WINDOWS = (WEEK_DAYS, QUARTER_DAYS)
GLOBAL_SCORE = "global_popularity_score"
LOCAL_SCORE = "local_popularity_score"

_Z_SCORES = {"normalized_like_perc": "like_rate", "normalized_watch_perc": "watch_rate"}
_SHIFTED_Z_SCORES = ("normalized_like_perc_p", "normalized_watch_perc_p")
_EPSILON = 1e-9
# Small regions often have a single video or identical rates. This fallback makes their z-scores 0 instead of null.
_REGION_FALLBACK_STDDEV = 100.0


def global_table(warehouse: Warehouse, days: int) -> Table:
    """Return the global popularity table for a window."""
    return Table(warehouse, f"global_popular_l{days}d")


def local_table(warehouse: Warehouse, days: int) -> Table:
    """Return the regional popularity table for a window."""
    return Table(warehouse, f"local_popular_l{days}d")


def build_global(
    pairs: DataFrame, as_of: datetime, days: int, shifted: bool = False
) -> DataFrame:
    """Score the videos watched in the window. If ``shifted`` is set, return shifted instead of raw z-scores."""
    scored = score_videos(video_rates(watched_since(pairs, as_of, days)))
    return scored.select(
        "video_id",
        *(_SHIFTED_Z_SCORES if shifted else _Z_SCORES),
        F.col("score").alias(GLOBAL_SCORE),
    )


def build_local(
    pairs: DataFrame, facts: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Score the videos watched in the window per region. Unknown viewers are grouped under a null region."""
    pairs_with_region = bucketed_lookup(
        watched_since(pairs, as_of, days), user_facts.select_regions(facts), "user_id"
    )
    rates = materialize(video_rates(pairs_with_region, within="region"))
    scored = score_videos(rates, within="region", flat_stddev=_REGION_FALLBACK_STDDEV)
    return scored.select(
        "video_id", "region", *_Z_SCORES, F.col("score").alias(LOCAL_SCORE)
    )


def refresh_global(warehouse: Warehouse, as_of: datetime, days: int) -> None:
    """Rebuild a global popularity table from the stored relation. The weekly table stores shifted z-scores."""
    pairs = _read_window(warehouse, as_of, days)
    global_table(warehouse, days).replace(
        build_global(pairs, as_of, days, shifted=days == WEEK_DAYS)
    )


def refresh_local(warehouse: Warehouse, as_of: datetime, days: int) -> None:
    """Rebuild a regional popularity table from the stored relation and user facts."""
    pairs = _read_window(warehouse, as_of, days)
    facts = user_facts.table(warehouse).read()
    local_table(warehouse, days).replace(build_local(pairs, facts, as_of, days))


def watched_since(pairs: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Filter to relation rows last watched no earlier than ``days`` before ``as_of``, with no upper bound."""
    return pairs.filter(
        F.col("last_watched_timestamp") >= timestamp(as_of - timedelta(days=days))
    )


def video_rates(pairs: DataFrame, within: str | None = None) -> DataFrame:
    """Compute like and watch rates per video from relation rows, optionally also grouping by ``within``."""
    outcomes = relation.outcome_columns()
    return pairs.groupBy("video_id", *([within] if within else [])).agg(
        F.avg(outcomes["like"]).alias("like_rate"),
        F.avg(outcomes["watch_percentage"]).alias("watch_rate"),
    )


def score_videos(
    rates: DataFrame, within: str | None = None, flat_stddev: float | None = None
) -> DataFrame:
    """Add raw z-scores, shifted z-scores and ``score`` to the output of ``video_rates``; see ``standardize``."""
    like_z, watch_z = map(F.col, _Z_SCORES)
    min_z = strict_least(like_z, watch_z)
    like_shifted = like_z - min_z + 1
    watch_shifted = watch_z - min_z + 1
    score = 2 / (1 / (like_shifted + _EPSILON) + 1 / (watch_shifted + _EPSILON))
    shifted_columns = dict(
        zip(_SHIFTED_Z_SCORES, (like_shifted, watch_shifted), strict=True)
    )
    return standardize(rates, _Z_SCORES, within, flat_stddev).withColumns(
        {**shifted_columns, "score": score}
    )


def best_first(score_col: str, video_col: str = "video_id") -> list[Column]:
    """Return the sort order for all video rankings: score descending, then video ID ascending.

    Scores are rounded to 6 decimals so that floating-point noise cannot break a tie.
    """
    return [F.round(score_col, 6).desc(), F.col(video_col).asc()]


def _read_window(warehouse: Warehouse, as_of: datetime, days: int) -> DataFrame:
    return relation.table(warehouse).read_since(as_of - timedelta(days=days))
