"""Test data builders. All data is synthetic, including the deliberately malformed payloads."""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchloom.embeddings.model import EMBEDDING_SIZE
from watchloom.sources.events import LIKE, SHARE, WATCH
from watchloom.sources.inputs import (
    EVENT_LOG,
    USER_SHARDS,
    VIDEO_EMBEDDINGS,
    VIDEO_OBJECTS,
    InputTable,
)

VIDEO_FILES = InputTable("video_files", "version_id bigint, content binary")
INPUTS = (EVENT_LOG, USER_SHARDS, VIDEO_OBJECTS, VIDEO_EMBEDDINGS, VIDEO_FILES)

POST_METADATA_ENTRIES = (
    ("post_id", "1"),
    ("timestamp", "1715560794"),
    ("canister_id", "maker"),
)


def june(day: int, hour: int = 0, minute: int = 0, microsecond: int = 0) -> datetime:
    return datetime(2024, 6, day, hour, minute, 0, microsecond)


def event(
    name: str | None,
    at: datetime | None,
    received: datetime | None = None,
    **payload: Any,
) -> dict:
    return {
        "event": name,
        "params": json.dumps(payload),
        "event_ts": at,
        "received_at": received or at or june(1),
    }


def watch(
    user: Any,
    video: Any,
    at: datetime | None,
    percentage: Any = 50,
    received: datetime | None = None,
) -> dict:
    return event(
        WATCH, at, received, user_id=user, video_id=video, percentage_watched=percentage
    )


def like(
    user: Any, video: Any, at: datetime | None, received: datetime | None = None
) -> dict:
    return event(LIKE, at, received, user_id=user, video_id=video)


def share(
    user: Any, video: Any, at: datetime | None, received: datetime | None = None
) -> dict:
    return event(SHARE, at, received, user_id=user, video_id=video)


def export_row(
    user: str,
    shard_date: date,
    last_updated: str | None,
    region: str | None,
    **overrides: Any,
) -> dict:
    return {
        "user_id": user,
        "shard_date": shard_date,
        "last_updated_date": last_updated,
        "geo": {"region": region},
    } | overrides


def clip(
    video: str,
    duration: int | None = 15,
    metadata: Sequence[tuple] | None = POST_METADATA_ENTRIES,
    **overrides: Any,
) -> dict:
    return {
        "uri": f"store://clips/{video}.mp4",
        "version_id": 1,
        "size_bytes": 1000,
        "updated_at": june(1),
        "metadata": metadata,
        "duration_sec": duration,
    } | overrides


def segment(
    video: str, vector: Sequence[float] | None, start: int | None = 0, **overrides: Any
) -> dict:
    return (
        clip(video)
        | {
            "embedding": vector,
            "start_sec": start,
            "embed_status": "",
            "embedded_at": june(1),
        }
        | overrides
    )


def pad_vector(*values: float) -> list[float]:
    """Right-pad the values with zeros to ``EMBEDDING_SIZE``."""
    return [*values, *[0.0] * (EMBEDDING_SIZE - len(values))]


def to_arrow_table(source: InputTable, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(source.schema))
    )


def make_df(source: InputTable, *rows: dict) -> DataFrame:
    return SparkSession.active().createDataFrame(
        to_arrow_table(source, rows), source.schema
    )


def make_event_log(*rows: dict) -> DataFrame:
    return make_df(EVENT_LOG, *rows)


def write_inputs(folder: Path, **rows: Sequence[dict]) -> str:
    """Write each input table to ``folder`` as Parquet. Omitted inputs are written as empty tables."""
    folder.mkdir(exist_ok=True)
    for source in INPUTS:
        pq.write_table(
            to_arrow_table(source, rows.get(source.name, [])), source.path(str(folder))
        )
    return str(folder)


def make_edge_case_inputs(seed: int = 0) -> dict[str, list[dict]]:
    """Generate low-cardinality input rows so that ties, duplicates and boundary values occur often."""
    rng = random.Random(seed)
    users = ["guest"] * 9 + [
        "",
        " u0",
        "U0",
        "￮",
        "\U0001f600",
        7,
        *(f"u{i}" for i in range(12)),
    ]
    videos = ["viral"] * 9 + [
        "",
        "a/b",
        "￮",
        "\U0001f600",
        *(f"v{i}" for i in range(24)),
    ]
    distinct_videos = sorted({*videos, "unseen", "drafts/unseen"})
    return {
        "event_log": _with_duplicates(
            rng, [_edge_case_event(rng, users, videos) for _ in range(1500)]
        ),
        "user_shards": _with_duplicates(
            rng, _edge_case_exports(rng, sorted({*map(str, users[:-2]), "idle"}))
        ),
        "video_objects": _edge_case_objects(rng, distinct_videos[2:]),
        "video_embeddings": _with_duplicates(
            rng, _edge_case_segments(rng, rng.sample(distinct_videos, 22))
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicates = [dict(row) for row in rng.choices(rows, k=len(rows) // 8)]
    for row in duplicates[::2]:
        if "received_at" in row and row["received_at"] < june(28):
            row["received_at"] += timedelta(days=2)
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _edge_case_event(rng: random.Random, users: list, videos: list) -> dict:
    base_times = [
        datetime(2024, 3, 10, 2),
        datetime(2024, 4, 2),
        datetime(2024, 5, 1),
        datetime(2024, 7, 1),
    ]
    base_times += [june(day) for day in (1, 11, 17, 18, 24, 25, 27, 30)] + [
        june(30, 12)
    ]
    offset = timedelta(
        minutes=rng.choice([-30, 0, 0, 10, 20, 30, 60]),
        microseconds=rng.choice([-1, 0, 0, 0, 1]),
    )
    event_ts = rng.choice(base_times) + offset
    delays = [timedelta()] * 6 + [
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=6),
    ]
    edge_case_percentages = [0, 100, 100.5, -3, "87.5", "NaN", "87%", None, True]
    row = event(
        rng.choice(
            [WATCH] * 12
            + [LIKE] * 4
            + [SHARE] * 2
            + ["app_opened", "", None, LIKE.upper()]
        ),
        event_ts if rng.random() > 0.04 else None,
        event_ts + rng.choice([*delays, timedelta(minutes=-5)]),
        user_id=rng.choice([*users, None, {"id": "u0"}]),
        video_id=rng.choice([*videos, None, ["v0"]]),
        percentage_watched=rng.choice(
            [rng.uniform(0, 100)] * 12 + edge_case_percentages
        ),
    )
    payload = row["params"]
    return row | {
        "params": rng.choice(
            [payload] * 60 + [None, "", payload[:-1], f"[{payload}]", f"{payload} {{}}"]
        )
    }


def _edge_case_exports(rng: random.Random, users: list[str]) -> list[dict]:
    shard_dates = [
        date(2024, 4, 30),
        date(2024, 5, 1),
        *(date(2024, 6, day) for day in (1, 17, 27, 28, 29, 30)),
    ]
    update_dates = [
        "20240401",
        "20240601",
        "20240617",
        "20240628",
        "20240629",
        "20240702",
        "20240631",
        "2024-6-1",
        "",
        None,
    ]
    regions = ["North", "north", "", None]
    geo_values = [
        {"region": region, "country": country}
        for region in regions
        for country in ("A", None)
    ]
    return [
        export_row(user, shard_date, rng.choice(update_dates), None)
        | {
            "geo": rng.choice([*geo_values, None]),
            "device": rng.choice(
                [{"operating_system": "one"}, {"operating_system": None}, None]
            ),
            "audiences": rng.choice(
                [[{"name": "new"}, {"name": "new"}, {"name": None}, None], [], None]
            ),
            "user_ltv": rng.choice([{"sessions": 3}, None]),
            "predictions": rng.choice([{"churn_score_7d": 0.5}, {}, None]),
        }
        for user in users
        for shard_date in rng.sample(shard_dates, rng.randint(1, 6))
    ]


def _edge_case_metadata(rng: random.Random) -> list[tuple] | None:
    post_id = rng.choice(["1", "10", "2", None])
    creator = rng.choice(["a", "b", "", None])
    entries = [("post_id", post_id), POST_METADATA_ENTRIES[1], ("canister_id", creator)]
    malformed = [[*entries, entries[0]], entries[1:], [("Post_Id", "1")], [], None]
    return rng.choice([entries, entries, entries[::-1], [*entries, None], *malformed])


def _edge_case_objects(rng: random.Random, videos: list[str]) -> list[dict]:
    durations = [None, 0, -4, 1, 10, 11, 25, 301]
    objects = [
        clip(video, rng.choice(durations), _edge_case_metadata(rng)) for video in videos
    ]
    return [
        *objects,
        *(
            clip("", uri=uri)
            for uri in (
                "store://clips/v0.MP4",
                "store://clips/",
                "store://x",
                "a b.png",
            )
        ),
    ]


def _edge_case_segments(rng: random.Random, videos: list[str]) -> list[dict]:
    np_rng = np.random.default_rng(rng.randrange(1000))
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        pad_vector(),
        pad_vector(float("nan")),
        pad_vector(float("inf")),
        pad_vector(None),
    ]
    timestamps = [datetime(2024, 5, 31, 23, 59, 59), june(1), june(9)]
    return [
        segment(
            video,
            (
                np_rng.normal(size=EMBEDDING_SIZE).tolist()
                if rng.random() < 0.75
                else rng.choice(invalid_vectors)
            ),
            rng.choice([0, 0, 10, None]),
            metadata=_edge_case_metadata(rng),
            version_id=rng.choice([1, 1, 2]),
            embedded_at=rng.choice(timestamps),
        )
        for video in videos
        for _ in range(rng.randint(1, 5))
    ] + [
        segment("cancelled", pad_vector(1.0)),
        segment("cancelled", pad_vector(-1.0), 10),
    ]
