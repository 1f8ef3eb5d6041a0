"""Test merge semantics, idempotency and failure recovery of the scheduled jobs on handcrafted rows."""

from datetime import date

import pytest

from tests import made_up
from tests.compare import assert_matches_sql, rows
from tests.made_up import (
    event,
    export_row,
    make_df,
    june,
    like,
    make_event_log,
    share,
    watch,
)
from watchloom import timeline
from watchloom.audits import payloads
from watchloom.features import (
    event_counts,
    exact_metrics,
    popularity,
    queries,
    relation,
    sql,
    user_facts,
    user_metrics,
    user_regions,
    video_quality,
    video_stats,
)
from watchloom.plans import drills, feature_refresh, nightly
from watchloom.sources.events import filter_received_before
from watchloom.sources.inputs import EVENT_LOG, USER_SHARDS

FIRST_BATCH = [
    watch("a", "v", june(1), 20),
    watch("a", "v", june(2), 40),
    like("a", "v", june(2)),
    watch("a", "w", june(3)),
]
SECOND_BATCH = [
    watch("a", "v", june(5), 90),
    watch("b", "v", june(6)),
    share("a", "w", june(6)),
]


def files(warehouse, *features):
    return [
        sorted(feature.table(warehouse).read().inputFiles()) for feature in features
    ]


def test_relation_merge_preserves_flags_and_overwrites_other_columns(warehouse):
    relation.refresh(warehouse, make_event_log(*FIRST_BATCH))
    assert rows(relation.table(warehouse).read())[0] == (
        "a",
        "v",
        june(2),
        0.3,
        june(2),
        True,
        None,
        False,
    )
    relation.refresh(
        warehouse,
        make_event_log(
            *FIRST_BATCH, *SECOND_BATCH, watch("late", "v", june(3), received=june(9))
        ),
    )
    assert rows(relation.table(warehouse).read()) == [
        ("a", "v", june(5), 0.9, None, True, None, False),
        ("a", "w", june(3), 0.5, None, False, None, False),
        ("b", "v", june(6), 0.5, None, False, None, False),
    ]


def test_merged_metrics_double_count_rewatches_and_normalization_lags_one_merge(
    warehouse,
):
    for events in (FIRST_BATCH, FIRST_BATCH + SECOND_BATCH):
        feature_refresh.refresh_features(
            warehouse, make_event_log(*events), through="user_metrics"
        )
    user = user_metrics.table(warehouse).read().filter("user_id = 'a'").first()
    assert (user.total_watches, user.total_likes, user.user_like_avg) == (
        3,
        2,
        pytest.approx(2 / 3),
    )
    assert (user.user_normalized_like_avg, user.user_like_stddev) == (0.25, None)


def test_average_video_score_equals_offset_squared(spark):
    quality_df = feature_refresh.build_feature_tables(
        make_event_log(watch("a", "v", june(1)), watch("a", "w", june(1)))
    )["video_quality"]
    assert rows(quality_df, "quality_score") == [(14400.0,), (14400.0,)]


def test_single_video_has_null_score_and_merge_inserts_zero_normalized_rate(warehouse):
    for events in ([watch("a", "v", june(1))], [watch("b", "w", june(2))]):
        feature_refresh.refresh_features(warehouse, make_event_log(*events))
    actual = rows(
        video_quality.table(warehouse).read(),
        "video_id",
        "normalized_like_perc",
        "quality_score",
    )
    assert actual == [("v", None, None), ("w", 0.0, None)]


def test_constant_rates_normalize_to_null_globally_and_zero_regionally(
    spark, empty_dir
):
    relation_df = relation.build(
        make_event_log(watch("a", "v", june(30)), watch("a", "w", june(30)))
    )
    global_df = popularity.build_global(relation_df, timeline.AS_OF, 7)
    regional_df = popularity.build_local(
        relation_df, queries.user_facts_init(spark, empty_dir), timeline.AS_OF, 7
    )
    assert rows(global_df)[0] == ("v", None, None, None)
    assert rows(regional_df)[0] == ("v", None, 0.0, 0.0, pytest.approx(1))


def test_three_refreshes_without_broadcasts_match_sql(
    spark, other_warehouse, awkward_dir, no_broadcasts
):
    run_times = [june(1), june(18), june(27)]
    feature_refresh.replay(
        other_warehouse, EVENT_LOG.read(spark, awkward_dir), run_times
    )
    ctes = sql.refresh_ctes(*(f"received_at < '{run_time}'" for run_time in run_times))
    for feature in (relation, user_metrics, video_stats, video_quality):
        table = feature.table(other_warehouse)
        assert_matches_sql(table.read(), f"{ctes} FROM {table.name}_3", awkward_dir)


def test_refresh_resumes_after_interruption_and_is_idempotent(warehouse):
    feature_refresh.refresh_features(warehouse, make_event_log(*FIRST_BATCH))
    initial_files = files(warehouse, video_stats, video_quality)
    drills.simulate_interrupted_refresh(
        warehouse, make_event_log(*FIRST_BATCH, *SECOND_BATCH), stop_at="video_stats"
    )
    assert files(warehouse, video_stats, video_quality) == initial_files
    assert video_stats.table(warehouse).unused_folders()

    committed_files = files(warehouse, relation, user_metrics)
    feature_refresh.refresh_features(
        warehouse, make_event_log(*FIRST_BATCH, *SECOND_BATCH)
    )
    assert files(warehouse, relation, user_metrics) == committed_files
    assert rows(
        video_stats.table(warehouse).read(), "video_id", "total_impressions"
    ) == [("v", 3), ("w", 1)]

    final_files = files(warehouse, relation, user_metrics, video_stats, video_quality)
    feature_refresh.refresh_features(
        warehouse, make_event_log(*FIRST_BATCH, *SECOND_BATCH)
    )
    assert (
        files(warehouse, relation, user_metrics, video_stats, video_quality)
        == final_files
    )


def test_rebuild_corrects_double_counting_from_merges(warehouse):
    for events, rebuild in (
        (FIRST_BATCH, False),
        (FIRST_BATCH + SECOND_BATCH, False),
        (FIRST_BATCH + SECOND_BATCH, True),
    ):
        feature_refresh.refresh_features(
            warehouse, make_event_log(*events), rebuild=rebuild
        )
    assert rows(
        video_quality.table(warehouse).read(), "video_id", "total_impressions"
    ) == [("v", 2), ("w", 1)]


def test_interrupted_replay_resumes_from_unfinished_run(warehouse):
    events_df = make_event_log(*FIRST_BATCH, *SECOND_BATCH)
    run_times = [june(4), june(6), june(7)]
    feature_refresh.replay(warehouse, events_df, run_times[:1])
    with pytest.raises(drills.InjectedFailure):
        feature_refresh.replay(
            drills.FaultInjectingWarehouse(**vars(warehouse), stop_at="global_stats"),
            events_df,
            run_times,
        )
    feature_refresh.replay(warehouse, events_df, run_times)
    assert rows(
        video_quality.table(warehouse).read(), "video_id", "total_impressions"
    ) == [("v", 1 + 2 + 3), ("w", 1)]


def test_nightly_job_can_be_rerun_after_failure(warehouse, tmp_path):
    data_dir = made_up.write_inputs(
        tmp_path / "data", event_log=FIRST_BATCH + SECOND_BATCH
    )
    report = rows(nightly.run(warehouse, data_dir, june(7)))
    ranking = rows(popularity.global_table(warehouse, 7).read())
    with pytest.raises(drills.InjectedFailure):
        nightly.run(
            drills.FaultInjectingWarehouse(
                **vars(warehouse), stop_at="global_popular_l7d"
            ),
            data_dir,
            june(30),
        )
    assert rows(popularity.global_table(warehouse, 7).read()) == ranking
    assert rows(nightly.run(warehouse, data_dir, june(7))) == report


def test_query_results_are_sorted(spark, awkward_dir):
    scores = [
        row[-1] for row in queries.global_popular_l7d(spark, awkward_dir).collect()
    ]
    assert scores == sorted(scores, reverse=True)
    ranking = queries.local_popular_l7d(spark, awkward_dir).collect()
    sort_keys = [
        (row.region is not None, row.region, row.local_popularity_score)
        for row in ranking
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)
    counts = queries.event_counts_init(spark, awkward_dir).collect()
    assert counts == sorted(
        counts,
        key=lambda r: (
            -r.event_date.toordinal(),
            r.event_name is not None,
            r.event_name,
        ),
    )


def test_event_counts_keep_latest_dates_and_overwrite_previous_day(warehouse):
    events = [event("open", june(day)) for day in (1, 2, 2, 9)]
    assert rows(
        event_counts.build(make_event_log(*events, event("open", None)), dates=2),
        "event_count",
    ) == [(1,), (2,)]
    event_counts.refresh(warehouse, make_event_log(*events), date(2024, 6, 9))
    for _ in range(2):
        event_counts.refresh(
            warehouse, make_event_log(*events, *events), date(2024, 6, 10)
        )
    assert [count for *_, count in rows(event_counts.table(warehouse).read())] == [
        1,
        2,
        2,
    ]


def test_event_counts_backfill_is_idempotent(warehouse):
    events = [event(None, june(1)), event("open", june(2))]
    late_event = event(None, june(1), received=june(9))
    event_counts.corrected_table(warehouse).replace(
        event_counts.count_events(make_event_log(*events))
    )
    assert rows(
        event_counts.backfill(warehouse, make_event_log(*events, late_event), june(9))
    ) == [(date(2024, 6, 1), None, 1, 2)]
    assert (
        rows(
            event_counts.backfill(
                warehouse, make_event_log(*events, late_event), june(9)
            )
        )
        == []
    )
    assert rows(event_counts.corrected_table(warehouse).read()) == rows(
        event_counts.count_events(make_event_log(*events, late_event))
    )


def test_user_facts_refresh_uses_two_day_lookback(warehouse):
    first_export = export_row("a", date(2024, 6, 1), "20240601", "old")
    later_exports = [
        export_row(user, date(2024, 6, 9), day, None)
        for user, day in (("a", "20240608"), ("missed", "20240607"))
    ]
    user_facts.refresh(warehouse, make_df(USER_SHARDS, first_export), date(2024, 6, 2))
    for _ in range(2):
        user_facts.refresh(
            warehouse,
            make_df(USER_SHARDS, first_export, *later_exports),
            date(2024, 6, 10),
        )
        assert rows(user_facts.select_regions(user_facts.table(warehouse).read())) == [
            ("a", None)
        ]


def test_conflicting_feed_rows_are_quarantined(spark, warehouse):
    schema = "user_id string, region string"
    user_regions.table(warehouse).replace(
        spark.createDataFrame([("torn", "x"), ("moved", "x")], schema)
    )
    feed = [("torn", "y"), ("torn", "y"), ("moved", None), ("new", "y"), ("new", "z")]
    user_regions.checked_upsert(warehouse, spark.createDataFrame(feed, schema))
    assert rows(user_regions.conflicts_table(warehouse).read()) == feed[:2]
    assert rows(user_regions.table(warehouse).read(), "user_id", "region") == [
        *feed[2:],
        ("torn", "x"),
    ]


def test_exact_metrics_match_full_rebuild_after_failures_and_reruns(
    spark, other_warehouse, awkward_dir
):
    events_df = EVENT_LOG.read(spark, awkward_dir)
    exact_metrics.refresh(other_warehouse, filter_received_before(events_df, june(11)))
    failing_warehouse = drills.FaultInjectingWarehouse(
        **vars(other_warehouse), stop_at="exact_user_metrics"
    )
    with pytest.raises(drills.InjectedFailure):
        exact_metrics.refresh(
            failing_warehouse, filter_received_before(events_df, june(25))
        )
    for received_df in (
        filter_received_before(events_df, june(30)),
        events_df,
        events_df,
    ):
        exact_metrics.refresh(other_warehouse, received_df)
    assert_matches_sql(
        exact_metrics.table(other_warehouse).read(), sql.USER_METRICS_INIT, awkward_dir
    )


def test_invalid_rows_are_quarantined_with_their_payload(warehouse):
    invalid_event = watch("a", "v", june(1), "87%")
    payloads.refresh(warehouse, make_event_log(watch("a", "v", june(1)), invalid_event))
    assert rows(payloads.typed_table(warehouse).read(), "percentage_watched") == [
        (50.0,)
    ]
    quarantined_df = payloads.quarantine_table(warehouse).read()
    assert rows(quarantined_df, "problem", "params") == [
        ("bad_percentage", invalid_event["params"])
    ]
