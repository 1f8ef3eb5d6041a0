"""Tests that streaming output is independent of input order, batch boundaries and crash recovery."""

import random
from dataclasses import dataclass, field
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.made_up import june, like, make_event_log, watch
from watchloom.features import video_quality
from watchloom.features.queries import user_facts_init
from watchloom.plans.feature_refresh import refresh_features
from watchloom.sources.events import interactions
from watchloom.sources.inputs import EVENT_LOG, USER_SHARDS, VIDEO_EMBEDDINGS
from watchloom.storage.warehouse import Warehouse
from watchloom.streaming import (
    embedding,
    event_counts,
    feature_refresh,
    like_attribution,
    redeliveries,
    region_leaders,
    relation,
    sql,
    user_facts,
    video_index,
    video_windows,
)
from watchloom.streaming.batches import MicroBatch


@dataclass(frozen=True)
class CrashingWarehouse(Warehouse):
    """Warehouse that fails a job right after its first table is published, before Spark commits the batch."""

    published: list[str] = field(default_factory=list)

    def publish_version(self, table, version, text):
        self.published.append(table)
        if self.published[0] == table:
            super().publish_version(table, version, text)
        raise RuntimeError("crashed on purpose")


def write_batch(source, batch, data_dir, batch_id):
    source_dir = data_dir / f"{source.name}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        made_up.to_arrow_table(source, batch), source_dir / f"{batch_id}.parquet"
    )


@pytest.fixture
def stream_in_pieces(spark, awkward_dir, other_warehouse, tmp_path):
    """Return a runner that streams edge-case data in four random batches, crashing on the third and restarting."""

    def run(source, start_job):
        records = pq.read_table(source.path(awkward_dir)).to_pylist()
        random.Random(0).shuffle(records)
        read_stream = partial(source.stream, spark, str(tmp_path), batch_bytes=1)
        for batch_id in (0, 1):
            write_batch(source, records[batch_id::4], tmp_path, batch_id)
        start_job(other_warehouse, read_stream()).awaitTermination()
        for batch_id in (2, 3):
            write_batch(source, records[batch_id::4], tmp_path, batch_id)
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            start_job(
                CrashingWarehouse(**vars(other_warehouse)), read_stream()
            ).awaitTermination()
        start_job(other_warehouse, read_stream()).awaitTermination()
        return other_warehouse

    return run


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (relation, EVENT_LOG, sql.STREAM_RELATION_UPSERT),
        (event_counts, EVENT_LOG, sql.STREAM_EVENT_COUNTS),
        (user_facts, USER_SHARDS, sql.STREAM_USER_FACTS),
        (video_windows, EVENT_LOG, sql.STREAM_VIDEO_WINDOW_STATS),
        (redeliveries, EVENT_LOG, sql.STREAM_EVENT_REDELIVERIES),
        (like_attribution, EVENT_LOG, sql.STREAM_LIKE_ATTRIBUTION),
    ],
    ids=[
        "relation",
        "event_counts",
        "user_facts",
        "video_windows",
        "redeliveries",
        "like_attribution",
    ],
)
def test_final_table_matches_sql(stream_in_pieces, awkward_dir, job, source, statement):
    warehouse = stream_in_pieces(source, job.start)
    actual = (
        job.read(warehouse) if hasattr(job, "read") else job.table(warehouse).read()
    )
    assert_matches_sql(actual, statement, awkward_dir)


def test_region_leaders_match_sql(spark, stream_in_pieces, awkward_dir):
    warehouse = stream_in_pieces(
        EVENT_LOG,
        partial(region_leaders.start, facts=user_facts_init(spark, awkward_dir)),
    )
    assert_matches_sql(
        region_leaders.table(warehouse).read(), sql.STREAM_REGION_LEADERS, awkward_dir
    )


def test_video_index_matches_sql(stream_in_pieces, awkward_dir):
    index_df = video_index.table(
        stream_in_pieces(VIDEO_EMBEDDINGS, video_index.start)
    ).read()
    actual = index_df.withColumn("vector_length", F.size("embedding")).drop(
        "post_timestamp", "embedding"
    )
    assert_matches_sql(actual, sql.STREAM_VIDEO_INDEX, awkward_dir)


def test_events_over_an_hour_late_are_written_to_late_table_once(warehouse):
    events = make_event_log(
        watch("u", "v", june(1), received=june(1, 1)),
        like("u", "v", june(1), received=june(1, 1, 0, 1)),
    )
    for _ in range(2):
        video_windows.apply(warehouse, MicroBatch(interactions(events), 0))
    assert rows(video_windows.read(warehouse)) == [(june(1), "v", 1, 0, 0, 0.5)]
    assert rows(video_windows.late_events_table(warehouse).read(), "event") == [
        ("like_video",)
    ]


def test_batch_id_reset_raises_instead_of_skipping(warehouse):
    events = make_event_log(watch("u", "v", june(1)))
    redeliveries.apply(warehouse, MicroBatch(events, 5))
    with pytest.raises(RuntimeError, match="holds batch 5"):
        redeliveries.apply(warehouse, MicroBatch(events, 0))


def test_feature_refresh_reports_dropped_rows_and_is_idempotent(
    spark, warehouse, other_warehouse, tmp_path
):
    first_batch = [
        watch("a", "v", june(2), 10),
        watch("b", "w", june(3), 90),
        like("a", "v", june(2)),
    ]
    second_batch = [
        watch("a", "w", june(4)),
        watch("b", "v", june(3)),
        watch("b", "v", None),
        like("a", "w", june(5)),
    ]
    for batch_id, batch in enumerate((first_batch, second_batch)):
        write_batch(EVENT_LOG, batch, tmp_path, batch_id)
        feature_refresh.start(
            warehouse, EVENT_LOG.stream(spark, str(tmp_path))
        ).awaitTermination()
        refresh_features(other_warehouse, make_event_log(*batch))
    feature_refresh.apply(warehouse, MicroBatch(make_event_log(*second_batch), 1))
    assert rows(feature_refresh.report_table(warehouse).read()) == [
        (0, 3, 0),
        (1, 4, 2),
    ]
    assert_same_rows(
        *(
            video_quality.table(wh).read().toArrow()
            for wh in (warehouse, other_warehouse)
        )
    )
