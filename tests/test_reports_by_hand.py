"""Test reports on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from tests.compare import rows
from tests.made_up import (
    POST_METADATA_ENTRIES,
    clip,
    event,
    export_row,
    june,
    like,
    share,
    watch,
    write_inputs,
)
from watchloom.audits import queries as audits
from watchloom.engagement import queries as engagement
from watchloom.features.popularity import GLOBAL_SCORE
from watchloom.serving import charts, profiles
from watchloom.sources.events import LIKE, SHARE, WATCH
from watchloom.sources.inputs import VIDEO_OBJECTS

MAY = datetime(2024, 5, 20)
REVERTED_REGION_EXPORTS = [
    export_row("u", date(2024, 6, day), f"202406{updated:02}", region)
    for day, updated, region in (
        (1, 1, "N"),
        (2, 2, "N"),
        (3, 3, "wrong"),
        (4, 3, "S"),
        (6, 6, "N"),
        (7, 31, "bad"),
    )
]


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, *columns, **inputs: rows(
        query(spark, write_inputs(tmp_path, **inputs)), *columns
    )


def day(day_of_month):
    return date(2024, 6, day_of_month)


def test_sessions_split_on_thirty_minute_gap_but_not_at_midnight(report):
    first = june(1, 23, 50)
    second = first + timedelta(minutes=30, microseconds=-1)
    third = first + timedelta(minutes=60, microseconds=-1)
    events = [
        watch("u", "v", first, 20),
        watch("u", "v", second, 60),
        like("u", "w", third),
        share("u", "w", third),
    ]
    assert report(engagement.watch_sessions, event_log=events) == [
        ("u", first, second, 2, 0, 0, 1, 0.4),
        ("u", third, third, 0, 1, 1, 0, None),
    ]


def test_sunday_viewer_returning_on_monday_counts_toward_week_one_retention(report):
    sunday, monday = june(9, 23, 59), june(10)
    events = [
        watch("a", None, sunday, received=june(30)),
        watch("a", "v", monday),
        watch("b", "v", june(3)),
    ]
    assert report(
        engagement.retention_cohorts, event_log=[*events, watch("c", "v", monday)]
    ) == [
        (day(3), 0, 2, 2, 1.0),
        (day(3), 1, 2, 1, 0.5),
        (day(10), 0, 1, 1, 1.0),
    ]


def test_funnel_steps_require_same_video_and_day(report):
    events = [
        make_event("all", "v", june(1, hour))
        for hour, make_event in enumerate((share, like, watch))
    ]
    events += [
        watch("other", "v", june(1)),
        like("other", "w", june(1)),
        like("other", "v", june(2)),
    ]
    events += [
        watch("no like", "v", june(1)),
        share("no like", "v", june(1)),
        event("open", june(2), user_id="idle"),
    ]
    assert report(engagement.daily_engagement_funnel, event_log=events) == [
        (day(1), 3, 3, 3, 1, 1),
        (day(2), 2, 1, 0, 0, 0),
    ]


def test_returning_to_a_region_starts_a_new_period(report):
    assert report(
        engagement.user_region_history, user_shards=REVERTED_REGION_EXPORTS
    ) == [
        ("u", day(1), day(3), "N", 2),
        ("u", day(3), day(6), "S", 1),
        ("u", day(6), None, "N", 1),
    ]


def test_engagement_is_attributed_to_region_as_of_event_date(report):
    events = [
        like("u", "v", MAY),
        watch("u", "v", june(5, 23, 59), 30),
        *[watch("u", None, june(6), 80)] * 2,
    ]
    assert report(
        engagement.daily_region_engagement,
        event_log=events,
        user_shards=REVERTED_REGION_EXPORTS,
    ) == [
        (MAY.date(), None, 0, 1, 0, 0, None),
        (day(5), "S", 1, 0, 0, 1, 0.3),
        (day(6), "N", 2, 0, 0, 1, 0.8),
    ]


def test_same_region_name_in_different_countries_forms_separate_segments(report):
    shards = [
        export_row(user, day(1), "20240601", None, geo={"country": user, "region": "N"})
        for user in "AB"
    ]
    events = [
        watch("A", "v", june(1), 100),
        like("A", "v", june(1)),
        watch("A", "w", june(1), 50),
    ]
    events += [watch("B", "v", june(1), 25), watch(None, "v", june(1), 25)]
    actual = report(
        engagement.engagement_by_segment, event_log=events, user_shards=shards
    )
    assert [row for row in actual if row[0] in ("all", "region")] == [
        ("all", None, None, None, 4, 2, 0.25, 0.0, 0.5),
        ("region", None, None, None, 1, 0, 0.0, 0.0, 0.25),
        ("region", "A", "N", None, 2, 1, 0.5, 0.0, 0.75),
        ("region", "B", "N", None, 1, 1, 0.0, 0.0, 0.25),
    ]


def test_trending_videos_compare_ranks_across_full_rankings(spark):
    schema = f"video_id string, {GLOBAL_SCORE} double"
    weekly_df = spark.createDataFrame(
        [("b", 1.5), ("c", 1.5000001), (None, 2.0)], schema
    )
    quarterly_df = spark.createDataFrame(
        [("a", 1.9), ("c", 1.8), ("d", 1.7), ("b", 1.1), ("e", None)], schema
    )
    assert rows(charts.find_trending_videos(weekly_df, quarterly_df)) == [
        ("b", 1, 4, 0.5),
        ("c", 2, 2, -0.5),
    ]


def test_creator_quality_is_weighted_by_impressions(spark, tmp_path):
    clips = [
        clip("a"),
        clip("b"),
        clip("c"),
        clip("unseen"),
        clip("other", metadata=[("canister_id", "")]),
    ]
    objects_df = VIDEO_OBJECTS.read(
        spark,
        write_inputs(
            tmp_path,
            video_objects=[*clips, clip("x", metadata=POST_METADATA_ENTRIES * 2)],
        ),
    )
    scores = [("a", 10.0, 6), ("b", 30.0, 2), ("c", 30.00001, 0), ("x", 99.0, 9)]
    quality_df = spark.createDataFrame(
        scores, "video_id string, quality_score double, total_impressions bigint"
    )
    assert rows(profiles.aggregate_creator_quality(objects_df, quality_df)) == [
        ("", 1, 0, 0, None, None),
        ("maker", 4, 3, 8, 15.0, "b"),
    ]


def test_anomaly_baseline_uses_previous_seven_dates_with_events(report):
    events = [
        event("open", june(day_of_month))
        for day_of_month in (1, 2, 3, 4, 5, 6, 8, 20, 20, 20, 20)
    ] + [event(None, june(20))]
    assert report(audits.event_count_anomalies, event_log=events) == [
        (day(20), None, 1, 0.0, 0.0, 1.0, False),
        (day(20), "open", 4, 1.0, 0.0, 3.0, True),
    ]


def test_watermark_loss_report_assigns_first_matching_cause(report):
    events = [
        watch("u", "old", MAY),
        watch("u", "v", MAY, received=june(2)),
        watch("u", "v", None, received=june(2)),
    ]
    events += [
        like("u", None, june(2)),
        like("u", "old", june(2)),
        share("u", "v", june(2)),
        watch("u", "v", june(3)),
    ]
    assert report(audits.watermark_loss_report, event_log=events) == [
        (day(2), LIKE, "no_watch", 1),
        (day(2), LIKE, "null_id", 1),
        (day(2), SHARE, "merged", 1),
        (day(2), WATCH, "late", 1),
        (day(2), WATCH, "no_time", 1),
        (day(3), WATCH, "merged", 1),
    ]


def test_drift_reports_detect_rewatch_like_without_watch_and_late_watch(report):
    events = [watch("u", video, MAY, 20) for video in ("rewatched", "liked", "same")]
    events += [
        watch("u", "rewatched", june(2), 80),
        like("u", "liked", june(2)),
        watch("u", "late", MAY, 50, june(2)),
    ]
    assert report(audits.relation_merge_drift, event_log=events) == [
        ("u", "late", True, False, False, False),
        ("u", "liked", False, False, True, True),
        ("u", "rewatched", False, True, False, False),
    ]
    columns = (
        "video_id",
        "rebuilt_impressions",
        "merged_impressions",
        "impression_ratio",
    )
    assert report(audits.video_quality_drift, *columns, event_log=events) == [
        ("late", 1, None, None),
        ("liked", 1, 1, 1.0),
        # Video stats double-count the rewatch, then the quality table adds that cumulative total to its own.
        ("rewatched", 1, 1 + 2, 3.0),
        ("same", 1, 1, 1.0),
    ]
