"""Use Spark's record-count metrics to verify that incremental jobs read and shuffle only the data they need."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan, rows, traffic
from tests.made_up import make_event_log, watch
from watchloom.features import (
    event_counts,
    exact_metrics,
    popularity,
    queries,
    relation,
    user_facts,
    user_metrics,
)
from watchloom.operators.joins import bucketed_lookup
from watchloom.plans import nightly
from watchloom.sources.events import (
    WATCH,
    append_partitioned_by_day,
    filter_received_before,
)
from watchloom.sources.inputs import EVENT_LOG
from watchloom.storage.warehouse import ConcurrentRunError
from watchloom.streaming import redeliveries
from watchloom.streaming.batches import MicroBatch
from watchloom.streaming.queries import stream_event_counts

START = datetime(2024, 5, 1)
DAYS = 50
PER_DAY = 1000
LAST_DAY = START + timedelta(days=DAYS - 1)
END = START + timedelta(days=DAYS)
TOTAL_ROWS = DAYS * PER_DAY


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    """Create a synthetic event log partitioned by day, with a unique (user, video) pair per watch event."""
    data_dir = str(tmp_path_factory.mktemp("dated"))
    event_ts = F.expr(
        f"timestampadd(SECOND, id * 86400 DIV {PER_DAY}, TIMESTAMP_NTZ '{START}')"
    )
    payload = F.to_json(
        F.expr(
            "struct(id % 100 AS user_id, id DIV 100 AS video_id, id % 97 AS percentage_watched)"
        )
    )
    watches_df = spark.range(TOTAL_ROWS).select(
        F.lit(WATCH), payload, event_ts, event_ts
    )
    append_partitioned_by_day(
        watches_df.toDF("event", "params", "event_ts", "received_at"), data_dir
    )
    return EVENT_LOG.read(spark, data_dir)


@pytest.fixture(autouse=True)
def small_pages(session_setting):
    """Limit rows per Parquet page so that test files have as many pages as those of a large table."""
    session_setting("parquet.page.row.count.limit", "100")


def test_incremental_merge_reads_only_new_day_of_events(spark, warehouse, events):
    relation.refresh(warehouse, filter_received_before(events, LAST_DAY))
    user_metrics.refresh(warehouse)
    with traffic(spark) as merge_io:
        relation.refresh(warehouse, events)
    stored_keys_probed = TOTAL_ROWS - PER_DAY
    assert merge_io["read"] - stored_keys_probed < 0.1 * TOTAL_ROWS
    assert merge_io["shuffled"] < 0.1 * TOTAL_ROWS
    with traffic(spark) as user_metrics_io:
        user_metrics.refresh(warehouse)
    assert user_metrics_io["read"] < 0.1 * TOTAL_ROWS
    assert rows(
        user_metrics.table(warehouse).read().select("total_watches").distinct()
    ) == [(TOTAL_ROWS // 100,)]


def test_weekly_ranking_reads_about_one_week(spark, warehouse, events):
    relation.refresh(warehouse, events)
    with traffic(spark) as ranking_io:
        popularity.refresh_global(warehouse, END, popularity.WEEK_DAYS)
    assert 7 * PER_DAY <= ranking_io["read"] < 8 * PER_DAY


def test_event_counts_read_only_affected_partitions(spark, warehouse, events):
    event_counts.refresh(
        warehouse, filter_received_before(events, LAST_DAY), LAST_DAY.date()
    )
    event_counts.corrected_table(warehouse).replace(
        event_counts.table(warehouse).read()
    )
    with traffic(spark) as counts_io:
        event_counts.refresh(warehouse, events, END.date())
        corrections = rows(event_counts.backfill(warehouse, events, LAST_DAY))
    assert counts_io["read"] < 0.1 * TOTAL_ROWS
    assert corrections == [(LAST_DAY.date(), WATCH, 0, PER_DAY)]


def test_exact_metrics_without_new_events_read_only_last_day(spark, warehouse, events):
    exact_metrics.refresh(warehouse, events)
    with traffic(spark) as rerun_io:
        exact_metrics.refresh(warehouse, events)
    assert rerun_io["read"] <= PER_DAY


def test_micro_batch_with_late_event_reads_two_partitions(spark, warehouse, events):
    redeliveries.apply(warehouse, MicroBatch(events, 0))
    files_before = set(redeliveries.table(warehouse).read().inputFiles())
    with traffic(spark) as batch_io:
        redeliveries.apply(
            warehouse,
            MicroBatch(
                make_event_log(watch("u", "v", LAST_DAY), watch("u", "v", START)), 1
            ),
        )
    assert 2 * PER_DAY <= batch_io["read"] <= 2 * PER_DAY + 4
    assert (
        len(files_before - set(redeliveries.table(warehouse).read().inputFiles())) == 2
    )


def test_partitioned_and_unpartitioned_logs_give_same_results(
    spark, awkward_dir, tmp_path
):
    append_partitioned_by_day(EVENT_LOG.read(spark, awkward_dir), str(tmp_path))
    merge_queries = (
        queries.relation_merge,
        queries.event_counts_merge,
        queries.event_counts_late_backfill,
    )
    for query in (*merge_queries, stream_event_counts):
        assert_same_rows(
            *(
                query(spark, data_dir).toArrow()
                for data_dir in (awkward_dir, str(tmp_path))
            )
        )


def test_bucketed_lookup_avoids_shuffling_user_facts_before_and_after_update(
    spark, warehouse, no_broadcasts
):
    def make_exports(count, day):
        return spark.range(count).selectExpr(
            "string(id) AS user_id",
            f"named_struct('region', 'r{day}') AS geo",
            f"'202406{day}' AS last_updated_date",
            f"DATE '2024-06-{day}' AS shard_date",
        )

    user_ids = ["0"] * 3000 + [None] * 3000 + [str(i) for i in range(5, 60_000, 50)]
    viewers_df = spark.createDataFrame(
        list(enumerate(user_ids)), "number int, user_id string"
    )
    for count, day, updated_count in ((50_000, 10, 0), (100, 20, 100)):
        user_facts.refresh(warehouse, make_exports(count, day), date(2024, 6, day))
        joined_df = bucketed_lookup(
            viewers_df,
            user_facts.select_regions(user_facts.table(warehouse).read()),
            "user_id",
        )
        with traffic(spark) as join_io:
            actual = (
                joined_df.select(
                    "number", "region", F.spark_partition_id().alias("task")
                )
                .orderBy("number")
                .head(9000)
            )
        assert join_io["shuffled"] <= 2 * len(user_ids)
        match_flags = [
            user_id is not None and int(user_id) < 50_000 for user_id in user_ids
        ]
        assert [row.region for row in actual] == [
            ("r20" if int(user_id) < updated_count else "r10") if has_match else None
            for user_id, has_match in zip(user_ids, match_flags, strict=True)
        ]
        assert len({row.task for row in actual[:3000]}) == 8


def test_scored_rows_are_not_shuffled_by_region(spark, warehouse, awkward_dir):
    pairs_df, facts_df = nightly.refresh_viewing_tables(warehouse, awkward_dir, END)
    assert "hashpartitioning" not in get_physical_plan(
        popularity.build_local(pairs_df, facts_df, END, popularity.QUARTER_DAYS)
    )


def test_nightly_run_fails_when_relation_lock_is_held(warehouse, awkward_dir):
    with warehouse.exclusive(relation.LOCK), pytest.raises(ConcurrentRunError):
        nightly.run(warehouse, awkward_dir, END)
    assert not relation.table(warehouse).exists
