"""Runs an embedding model on video objects, producing one vector per 10-second segment."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.embeddings.model import EMBEDDING_SIZE, Model, UnreadableVideoError
from watchloom.storage.scratch import materialize_with_metrics

SEGMENT_SECONDS = 10
# A task retry repeats the paid model calls for roughly this many segments.
SEGMENTS_PER_TASK = 1000

_OBJECTS_PER_BATCH = 128

_RESULT_SCHEMA = (
    "embedding array<double>, embed_status string, start_sec int, end_sec int"
)
_RESULT_TYPES = (pa.list_(pa.float64()), pa.string(), pa.int32(), pa.int32())


class _SegmentResult(NamedTuple):
    embedding: np.ndarray
    embed_status: str
    start_sec: int | None = None
    end_sec: int | None = None


def embed_segments(objects: DataFrame, model: Model) -> DataFrame:
    """Return one row per segment: the object's columns, ``embedding``, ``embed_status``, ``start_sec`` and ``end_sec``.

    The whole object fails if it has no duration, the model cannot read it, or any vector is missing, the wrong length
    or non-finite. A failed object produces one row with an empty vector, the failure reason and null segment bounds.
    """
    segment_count = F.greatest(
        F.ceil(F.col("duration_sec") / SEGMENT_SECONDS), F.lit(1)
    )
    objects, metrics = materialize_with_metrics(
        objects, segments=F.zeroifnull(F.sum(segment_count))
    )
    # Object rows are small but slow to process, so size partitions by segment count rather than bytes.
    num_partitions = max(
        objects.sparkSession.sparkContext.defaultParallelism,
        metrics["segments"] // SEGMENTS_PER_TASK,
    )
    partitioned = objects.repartition(num_partitions, "uri")
    return partitioned.mapInArrow(
        partial(_embed_batches, model), f"{objects.schema.toDDL()}, {_RESULT_SCHEMA}"
    ).drop("duration_sec")


def _embed_batches(
    model: Model, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _OBJECTS_PER_BATCH):
            objects = batch.slice(offset, _OBJECTS_PER_BATCH)
            object_results = [
                _embed_object(model, **row)
                for row in objects.select(["uri", "duration_sec"]).to_pylist()
            ]
            output_batch = objects.take(
                np.repeat(
                    np.arange(len(object_results)),
                    [len(results) for results in object_results],
                )
            )
            columns = zip(
                *(result for results in object_results for result in results),
                strict=True,
            )
            for name, data_type, values in zip(
                _SegmentResult._fields, _RESULT_TYPES, columns, strict=True
            ):
                output_batch = output_batch.append_column(
                    name, pa.array(values, data_type)
                )
            yield output_batch


def _embed_object(
    model: Model, uri: str, duration_sec: int | None
) -> list[_SegmentResult]:
    starts = range(0, duration_sec or 0, SEGMENT_SECONDS)
    segments = [(start, min(start + SEGMENT_SECONDS, duration_sec)) for start in starts]
    if not segments:
        return [_SegmentResult(np.empty(0), "unreadable: no duration")]
    try:
        vectors = [
            np.asarray(vector, dtype=np.float64) for vector in model(uri, segments)
        ]
    except UnreadableVideoError as error:
        return [_SegmentResult(np.empty(0), f"unreadable: {error}")]
    if [vector.shape for vector in vectors] != [(EMBEDDING_SIZE,)] * len(
        segments
    ) or not np.isfinite(vectors).all():
        return [_SegmentResult(np.empty(0), "unusable vectors")]
    return [
        _SegmentResult(vector, "", *segment)
        for vector, segment in zip(vectors, segments, strict=True)
    ]
