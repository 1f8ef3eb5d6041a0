"""Tests for embedding jobs: batch limits, failure handling, retries and resumption."""

import os

import numpy as np
import pytest
from pyspark import TaskContext
from tests.compare import rows
from tests.made_up import POST_METADATA_ENTRIES, clip, make_df, pad_vector, segment
from watchloom.embeddings import index
from watchloom.embeddings.model import (
    ServiceBusyError,
    ServiceModel,
    UnreadableVideoError,
    hashed_model,
)
from watchloom.plans import embedding_run
from watchloom.sources.inputs import VIDEO_EMBEDDINGS, VIDEO_OBJECTS


def store(*videos, duration=15):
    return make_df(VIDEO_OBJECTS, *(clip(video, duration) for video in videos))


def names(df):
    return [
        uri.removeprefix("store://clips/").removesuffix(".mp4")
        for (uri,) in rows(df.select("uri").distinct())
    ]


def test_batches_select_uris_in_code_point_order(warehouse):
    objects_df = store("\U0001f600", "￮", "b", "B")
    assert names(
        embedding_run.embed_next_batch(warehouse, objects_df, hashed_model, cap=3)
    ) == ["B", "b", "￮"]
    assert names(
        embedding_run.embed_next_batch(warehouse, objects_df, hashed_model, cap=3)
    ) == ["\U0001f600"]
    assert (
        names(
            embedding_run.embed_next_batch(warehouse, objects_df, hashed_model, cap=3)
        )
        == []
    )


def test_embeds_all_segments_of_long_video(warehouse):
    appended_df = embedding_run.embed_next_batch(
        warehouse, store("long", duration=1234), hashed_model
    )
    actual = rows(appended_df, "start_sec", "end_sec", "embedding")
    segments = [(start, min(start + 10, 1234)) for start in range(0, 1234, 10)]
    assert [row[:2] for row in actual] == segments
    np.testing.assert_array_equal(
        [row[2] for row in actual], hashed_model("store://clips/long.mp4", segments)
    )


def test_task_retry_does_not_lose_or_duplicate_rows(warehouse):
    def crash_on_first_attempt(uri, segments):
        calls.append(uri)
        if len(calls) > 200 and not TaskContext.get().attemptNumber():
            os._exit(1)
        return hashed_model(uri, segments)

    calls = []
    count = 300 * warehouse.spark.sparkContext.defaultParallelism
    appended_df = embedding_run.embed_next_batch(
        warehouse, store(*range(count), duration=5), crash_on_first_attempt, cap=count
    )
    assert appended_df.count() == len(names(appended_df)) == count


def test_index_adds_only_new_uris_and_reports_ambiguous_rows(warehouse):
    initial_rows = [
        segment("a", pad_vector(1.0)),
        segment("short", [1.0]),
        segment(
            "two",
            pad_vector(1.0),
            metadata=[*POST_METADATA_ENTRIES, POST_METADATA_ENTRIES[0]],
        ),
    ]
    index.refresh(warehouse, make_df(VIDEO_EMBEDDINGS, *initial_rows))
    for _ in range(2):
        index.refresh(
            warehouse,
            make_df(
                VIDEO_EMBEDDINGS,
                *initial_rows,
                *(segment(video, pad_vector(1.0), 10) for video in "abb"),
            ),
        )
        assert [
            count
            for _, count in rows(index.table(warehouse).read().groupBy("uri").count())
        ] == [1, 2]
    assert names(index.ambiguous_table(warehouse).read()) == ["two"]


def test_service_receives_file_content_and_missing_file_is_recorded(
    warehouse, tmp_path
):
    (tmp_path / "a b.mp4").write_bytes(b"12345")
    model = ServiceModel(
        service=lambda content, segments: [
            pad_vector(float(len(content)), float(start)) for start, _ in segments
        ],
        locate=lambda uri: uri.replace("store://clips", f"file:{tmp_path}"),
    )
    appended_df = embedding_run.embed_next_batch(warehouse, store("a b", "gone"), model)
    actual = rows(
        appended_df.selectExpr("embed_status", "start_sec", "slice(embedding, 1, 2)")
    )
    assert actual == [
        ("", 0, [5, 0]),
        ("", 10, [5, 10]),
        ("unreadable: file not found", None, []),
    ]


def test_long_video_is_read_once_and_missing_file_yields_one_error_row(
    warehouse, tmp_path
):
    def resolve_uri(uri):
        with open(tmp_path / "reads", "a") as read_log:
            read_log.write("x")
        return uri.replace("store://clips", f"file:{tmp_path}")

    (tmp_path / "long.mp4").write_bytes(b"12345")
    model = ServiceModel(
        lambda content, segments: [pad_vector(float(len(segments)))] * len(segments),
        resolve_uri,
    )
    appended_df = embedding_run.embed_next_batch(
        warehouse, store("long", "gone", duration=900), model
    )
    actual = rows(appended_df.selectExpr("embed_status", "get(embedding, 0)"))
    assert actual == [("", 30)] * 90 + [("unreadable: file not found", None)]
    assert (tmp_path / "reads").read_text() == "xx"


def test_invalid_vectors_are_recorded_as_failures(warehouse):
    responses = {
        "nan": [pad_vector(1.0), pad_vector(float("nan"))],
        "short": [pad_vector(1.0), [1.0]],
        "few": [pad_vector(1.0)],
    }
    responses = {clip(video)["uri"]: vectors for video, vectors in responses.items()}
    appended_df = embedding_run.embed_next_batch(
        warehouse, store("nan", "short", "few"), lambda uri, _: responses[uri]
    )
    assert (
        rows(appended_df, "embed_status", "start_sec", "embedding")
        == [("unusable vectors", None, [])] * 3
    )


def test_busy_service_is_retried_up_to_max_attempts(tmp_path):
    def fake_service(content, segments):
        if responses.pop() == "busy":
            raise ServiceBusyError
        return [content]

    (tmp_path / "v").write_bytes(b"content")
    model = ServiceModel(fake_service, attempts=3, first_wait=0)
    responses = ["ready", "busy", "busy"]
    assert model(str(tmp_path / "v"), [(0, 10)]) == [b"content"]
    responses = ["ready", "busy", "busy", "busy"]
    with pytest.raises(ServiceBusyError):
        model(str(tmp_path / "v"), [(0, 10)])
    with pytest.raises(UnreadableVideoError):
        model(str(tmp_path / "absent"), [(0, 10)])
