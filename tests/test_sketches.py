"""Compare sketch-based estimates with exact results."""

import bisect
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import rows, sql_rows
from tests.made_up import june, make_event_log, watch
from watchloom.engagement import queries, sketches, sql
from watchloom.functions.times import timestamp
from watchloom.sources.events import WATCH


def assert_within(estimate, exact, rel_tol, abs_tol):
    assert abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def make_watch_log(spark, num_rows, user="id", video="'viral'"):
    """Build a single-day watch log. ``user`` and ``video`` are SQL expressions over the row number ``id``."""
    payload = F.expr(
        f"to_json(struct({user} AS user_id, {video} AS video_id, id % 101 AS percentage_watched))"
    )
    event_time = timestamp(june(1))
    return (
        spark.range(num_rows)
        .select(F.lit(WATCH), payload, event_time, event_time)
        .toDF(*make_event_log().columns)
    )


def test_video_reach(spark, data_dir):
    exact = sorted(sql_rows(sql.EXACT_VIDEO_AUDIENCES, data_dir))
    actual = rows(queries.approx_video_reach(spark, data_dir))
    for (video, viewers, percentages), (*id_and_count, estimate) in zip(
        exact, actual, strict=True
    ):
        assert id_and_count == [video, len(percentages)]
        assert_within(estimate, viewers, 0.05, 0)


def test_large_reach_is_within_tolerance_and_ignores_duplicates_and_order(spark):
    events_df = make_watch_log(spark, 60_000)
    [(_, _, estimate)] = rows(sketches.video_reach(events_df))
    assert_within(estimate, 60_000, 0.05, 0)
    assert rows(sketches.video_reach(events_df.union(events_df).repartition(3))) == [
        ("viral", 120_000, estimate)
    ]
    assert rows(sketches.video_reach(events_df.coalesce(1))) == [
        ("viral", 60_000, estimate)
    ]


def test_video_reach_is_zero_when_all_user_ids_are_null(spark):
    assert rows(sketches.video_reach(make_event_log(watch(None, "v", june(1))))) == [
        ("v", 1, 0)
    ]


def test_watch_quantiles(spark, data_dir):
    exact = sorted(sql_rows(sql.EXACT_VIDEO_AUDIENCES, data_dir))
    actual = rows(queries.approx_watch_quantiles(spark, data_dir))
    for (video, _, values), (actual_video, count, *quantiles) in zip(
        exact, actual, strict=True
    ):
        assert (actual_video, count, quantiles) == (
            video,
            len(values),
            sorted(quantiles),
        )
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in values
            assert bisect.bisect_left(values, value) <= (probability + 0.01) * count
            assert (
                bisect.bisect_right(values, value) >= (probability - 0.01) * count - 1
            )


def test_rolling_active_users(spark, data_dir):
    users_by_day = dict(sql_rows(sql.EXACT_DAILY_USERS, data_dir))
    actual = rows(queries.approx_rolling_active_users(spark, data_dir))
    assert [day for day, *_ in actual] == sorted(users_by_day)
    for window_end, *estimates in actual:
        for days, estimate in zip((1, 7, 90), estimates, strict=True):
            exact = {
                user
                for day in users_by_day
                if 0 <= (window_end - day).days < days
                for user in users_by_day[day]
            }
            assert_within(estimate, len(exact), 0.05, 0)


def test_daily_user_sketches_support_single_day_refresh(spark, warehouse):
    sketches.refresh_daily_users(warehouse, make_watch_log(spark, 50_000))
    sketches.refresh_daily_users(
        warehouse, make_event_log(watch("new", "v", june(8))), [date(2024, 6, 8)]
    )
    _, (_, daily, weekly, quarterly) = rows(
        sketches.rolling_active_users(sketches.daily_users_table(warehouse).read())
    )
    assert (daily, weekly) == (1, 1)
    assert_within(quarterly, 50_001, 0.05, 0)


def test_heavy_hitters(spark, data_dir):
    exact = {
        (kind, value): count
        for kind, value, count in sql_rows(sql.EXACT_ID_COUNTS, data_dir)
    }
    error_bound = 0.0005 * sum(exact.values()) / 2
    actual = {
        (kind, value): estimate
        for kind, value, estimate in rows(queries.approx_heavy_ids(spark, data_dir))
    }
    assert {
        key
        for key, count in exact.items()
        if key[1] is not None and count >= 2 * error_bound
    } <= set(actual)
    for key, estimate in actual.items():
        assert key[1] is not None
        assert abs(estimate - exact[key]) <= error_bound <= exact[key]


def test_heavy_hitters_with_more_distinct_ids_than_counters(spark):
    video_id_expr = """
        CASE WHEN id % 3 = 0 THEN 'viral' WHEN id % 999 = 1 THEN '' WHEN id % 2100 = 2 THEN 'light' ELSE hex(id) END
    """
    actual = rows(
        sketches.find_heavy_hitters(make_watch_log(spark, 400_000, video=video_id_expr))
    )
    assert [value for _, value, _ in actual] == ["", "viral"]
    assert [estimate for *_, estimate in actual] == pytest.approx(
        [401, 133_334], abs=200
    )
