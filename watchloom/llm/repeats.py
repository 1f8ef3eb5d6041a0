"""Remove every passage that occurs more than once in a corpus, using one suffix array per shard.

A **window** is a substring of the minimum match length. Equal windows must land in the same shard, so each is
partitioned by its **anchor** (minimizer): the lowest hash among its substrings of a fixed, shorter length. Consecutive
windows with the same anchor are shuffled together as a **piece**. Pieces whose anchor occurs only once are filtered out
before the shuffle. The rest are indexed in a per-shard suffix array built by induced sorting, and a window is repeated
if its suffix shares a prefix of at least the window length with an adjacent suffix. Hashes are used only for
partitioning: equality is decided on the bytes.

A skewed anchor with very many pieces would overflow a shard. Its distinct pieces are searched recursively as a separate
corpus, with longer anchors that split the group. The recursion ends at the latest when the anchor covers the whole
window, which leaves one distinct piece.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.llm import arrays, induced_sorting
from watchloom.llm.frames import (
    annotate,
    carried,
    iter_chunks,
    run_checkpointed,
    unpack_carried_columns,
)
from watchloom.llm.span_columns import bind
from watchloom.llm.texts import SPANS_TYPE, Texts
from watchloom.operators.joins import lookup
from watchloom.storage.scratch import materialize, materialize_with_metrics

MIN_BYTES = 200
SHARD_BYTES = 2 << 20
MAX_GROUP = 1000

# Texts are keyed by both id and content hash, so that ids may be null or duplicated.
_KEY_COLUMNS = ["id", "hash"]
# Each recursion level divides the number of anchor candidates per window by this factor.
_SPLIT_FACTOR = 6
_HASH_CHUNK_BYTES = 128 << 10
# Sentinels: 0 terminates the shard and 1 terminates a piece.
_PIECE_END, _FIRST_BYTE = 1, 2


class _SizeLimits(NamedTuple):
    window: int
    shard: int
    group: int


def remove_repeats(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    max_group: int = MAX_GROUP,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_bytes`` that also occurs at another position.

    Texts are compared in full as UTF-8, without normalization. A match never crosses document boundaries, but its
    occurrences may be in the same document and may overlap. All occurrences are removed, so no tie-breaking is needed.
    Null text is treated as empty. Each input row produces one output row: duplicate rows match each other, and
    ``doc_id`` may be null. Other columns are ignored, and an output column replaces a kept column of the same name.

    Args:
        min_bytes: minimum match length; must be at least 32.
        shard_bytes: approximate number of text bytes per suffix array.
        max_group: anchors with more pieces than this are split. Neither this nor ``shard_bytes`` affects the result.

    Returns:
        The ``keep`` columns, ``n_bytes``, the maximal removed ``spans``, and the ``kept`` bytes, which may begin or
        end in the middle of a character.
    """
    if min_bytes < 32:
        raise ValueError("min_bytes must be at least 32")
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        text.alias("bytes"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64(text).alias("hash"),
        F.lit(1).cast("bigint").alias("copies"),
        carried(keep),
    )
    sizes = _SizeLimits(min_bytes, shard_bytes, max_group)
    repeated_spans = run_checkpointed(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts, min_bytes * 3 // 4, sizes),
    )

    def remove_spans(column: pa.Array, spans: pa.Array) -> tuple:
        original = Texts.of(column)
        return (
            original.lengths,
            spans,
            original.without(*original.spans_of(spans)).to_arrow(),
        )

    inputs = ["bytes", F.coalesce("spans", F.array().cast(SPANS_TYPE))]
    schema = f"n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    texts_with_spans = texts.join(repeated_spans.hint("merge"), _KEY_COLUMNS, "left")
    return unpack_carried_columns(
        annotate(texts_with_spans, inputs, remove_spans, schema, ["carried"])
    )


def _find_repeated_spans(
    texts: DataFrame, n_candidates: int, sizes: _SizeLimits
) -> DataFrame:
    """Return the key and merged ``spans`` of each text that contains repeats.

    ``texts`` has ``bytes``, the key columns and a ``copies`` count. Each window selects its anchor from
    ``n_candidates`` substrings. When that is 0, each text is a single distinct window.
    """
    piece_ranges = texts.select("bytes", *_KEY_COLUMNS, "copies").mapInArrow(
        lambda batches: (
            _split_into_pieces(chunk, max(n_candidates, 1), sizes.window)
            for chunk in iter_chunks(batches, _HASH_CHUNK_BYTES)
        ),
        "id bigint, hash bigint, anchor bigint, start int, length int, weight bigint",
    )
    piece_ranges = materialize(piece_ranges)
    is_oversized = (F.count("*") > sizes.group) & F.lit(n_candidates > 0)
    groups = piece_ranges.groupBy("anchor").agg(
        F.sum("weight").alias("total"), is_oversized.alias("crowded")
    )
    repeated_anchors, metrics = materialize_with_metrics(
        groups.filter("total > 1").drop("total"), crowds=F.count_if("crowded")
    )

    search_ranges = lookup(
        piece_ranges.drop("weight"), repeated_anchors, "anchor", "inner"
    ).groupBy(*_KEY_COLUMNS)
    search_ranges = search_ranges.agg(
        F.collect_set(F.struct("anchor", "start", "length", "crowded")).alias("cuts")
    )
    pieces = texts.join(search_ranges.hint("merge"), _KEY_COLUMNS).select(
        F.inline(bind(F.col("bytes"), _extract_pieces)), *_KEY_COLUMNS, "copies"
    )
    if metrics["crowds"]:
        pieces = materialize(pieces)
        spans = _search_sorted_pieces(pieces.filter("NOT crowded"), sizes).union(
            _search_oversized_groups(pieces.filter("crowded"), n_candidates, sizes)
        )
    else:
        spans = _search_sorted_pieces(pieces, sizes)
    spans_by_text = spans.groupBy(*_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return spans_by_text.mapInArrow(
        lambda batches: map(_merged, batches),
        f"id bigint, hash bigint, spans {SPANS_TYPE}",
    )


def _extract_pieces(text: Column) -> Column:
    """Extract the ``bytes`` of each range in the ``cuts`` column, along with its metadata fields."""

    def extract_piece(piece_range: Column) -> Column:
        metadata = (
            piece_range[name].alias(name) for name in ("anchor", "start", "crowded")
        )
        return F.struct(
            F.substring(text, piece_range["start"] + 1, piece_range["length"]).alias(
                "bytes"
            ),
            *metadata,
        )

    return F.transform("cuts", extract_piece)


def _search_oversized_groups(
    pieces: DataFrame, n_candidates: int, sizes: _SizeLimits
) -> DataFrame:
    """Deduplicate the pieces of oversized groups, search them with longer anchors, and map the spans back."""
    content_key = {
        "content_id": F.xxhash64(F.lit(1), "bytes"),
        "content_hash": F.xxhash64("bytes"),
    }
    distinct = (
        pieces.groupBy("bytes")
        .agg(F.sum("copies"))
        .withColumns(content_key)
        .toDF("bytes", "copies", *_KEY_COLUMNS)
    )
    piece_spans = materialize(
        _find_repeated_spans(
            materialize(distinct), n_candidates // _SPLIT_FACTOR, sizes
        )
    ).toDF(*content_key, "spans")
    locations = pieces.withColumns(content_key).select(
        *_KEY_COLUMNS, *content_key, F.col("start").alias("origin")
    )
    joined = lookup(locations, piece_spans, list(content_key), "inner").select(
        *_KEY_COLUMNS, "origin", F.inline("spans")
    )
    return joined.selectExpr(
        *_KEY_COLUMNS, "origin + start AS start", "origin + `end` AS `end`"
    )


def _search_sorted_pieces(pieces: DataFrame, sizes: _SizeLimits) -> DataFrame:
    partitioned = (
        pieces.drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        partial(_search_groups, sizes),
        "id bigint, hash bigint, start bigint, end bigint",
    )


def _split_into_pieces(
    chunk: pa.RecordBatch, n_candidates: int, min_bytes: int
) -> pa.RecordBatch:
    """Split texts into pieces. A piece's ``weight`` counts its anchor's occurrences across all copies."""
    texts = Texts.of(chunk["bytes"])
    hashes = _substring_hashes(texts, min_bytes - n_candidates + 1)
    anchors = _sliding_minimum(hashes, n_candidates)
    is_run_start = arrays.is_run_start(anchors)
    is_run_start[texts.offsets[texts.offsets < len(anchors)]] = True
    run_starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(texts.offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts, len(anchors))[1:], texts.offsets[rows + 1] - min_bytes + 1
    )

    # Only periodic text has runs of more than n_candidates windows. Split those runs to keep pieces short.
    pieces_per_run = np.maximum(-((run_starts - run_ends) // n_candidates), 0)
    run_indices = arrays.row_indices(pieces_per_run)
    rows, starts = rows[run_indices], run_starts[
        run_indices
    ] + n_candidates * arrays.concat_ranges(
        np.zeros_like(pieces_per_run), pieces_per_run
    )
    last_windows = np.minimum(starts + n_candidates, run_ends[run_indices]) - 1
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    occurrences = (
        1
        + np.searchsorted(anchor_exits, last_windows)
        - np.searchsorted(anchor_exits, starts)
    )
    columns = {
        **{name: chunk[name].take(rows) for name in _KEY_COLUMNS},
        "anchor": anchors[starts].view(np.int64),
        "start": (starts - texts.offsets[rows]).astype(np.int32),
        "length": (last_windows - starts + min_bytes).astype(np.int32),
        "weight": occurrences * chunk["copies"].to_numpy()[rows],
    }
    return pa.record_batch(columns)


def _search_groups(
    sizes: _SizeLimits, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a task's anchor groups in shards. Groups in which every piece has a duplicate are emitted directly."""
    shard = []
    for groups in _iter_group_aligned_chunks(batches, sizes.shard):
        anchors = groups["anchor"].to_numpy()
        encoded = groups["bytes"].dictionary_encode()
        needs_search = np.isin(
            anchors, anchors[~_has_duplicates(groups, encoded)[encoded.indices]]
        )
        duplicates = groups.filter(~needs_search)
        starts = duplicates["start"].cast(pa.int64())
        bounds = {
            "start": starts,
            "end": pc.add(starts, pc.binary_length(duplicates["bytes"])),
        }
        yield pa.record_batch(
            {name: duplicates[name] for name in _KEY_COLUMNS} | bounds
        )

        if needs_search.any():
            shard.append(groups.filter(needs_search))
        if sum(part["bytes"].nbytes for part in shard) >= sizes.shard:
            yield _search_shard(pa.concat_batches(shard), sizes.window)
            shard = []
    if shard:
        yield _search_shard(pa.concat_batches(shard), sizes.window)


def _has_duplicates(pieces: pa.RecordBatch, encoded: pa.DictionaryArray) -> np.ndarray:
    """Return a mask of the distinct pieces that occur more than once."""
    return np.bincount(encoded.indices.to_numpy(), pieces["copies"].to_numpy()) > 1


def _search_shard(shard: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find the repeated spans in a shard. Identical pieces are indexed once and marked as repeated in full."""
    encoded = shard["bytes"].dictionary_encode()
    distinct = Texts.of(encoded.dictionary)
    text = np.insert(
        distinct.data.astype(np.int16) + _FIRST_BYTE, distinct.offsets[1:], _PIECE_END
    )
    text = np.append(text, np.int16(0))
    neighbors, lcp = induced_sorting.compute_permuted_lcp(
        text, induced_sorting.build_suffix_array(text)
    )
    is_repeated = lcp >= min_bytes
    is_repeated[neighbors[is_repeated]] = True

    counts = distinct.lengths - min_bytes + 1
    windows = arrays.concat_ranges(distinct.offsets[:-1], counts)
    piece_indices = arrays.row_indices(counts)
    windows = windows[
        is_repeated[windows + piece_indices]
        | _has_duplicates(shard, encoded)[piece_indices]
    ]
    is_span_start = arrays.is_run_start(windows - np.arange(len(windows)))
    spans_by_piece = distinct.spans_column(
        windows[is_span_start], windows[np.roll(is_span_start, -1)] + min_bytes
    )

    spans, counts = arrays.flatten_lists(spans_by_piece.take(encoded.indices))
    source_rows = shard.select([*_KEY_COLUMNS, "start"]).take(
        arrays.row_indices(counts)
    )
    bounds = {
        name: pc.add(spans.field(name), source_rows["start"])
        for name in ("start", "end")
    }
    return pa.record_batch({name: source_rows[name] for name in _KEY_COLUMNS} | bounds)


def _substring_hashes(texts: Texts, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position, by repeated doubling from eight bytes."""
    hashes = texts.eight_bytes()[:-7] * 0x9E3779B97F4A7C15
    covered = 8
    while covered < length:
        step = min(covered, length - covered)
        hashes ^= hashes >> 29
        hashes = hashes[:-step] * 0xBF58476D1CE4E5B9 + hashes[step:]
        covered = covered + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _iter_group_aligned_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rechunk pieces that are sorted by anchor so that no anchor group is split across chunks."""
    pending = None
    for chunk in iter_chunks(batches, chunk_bytes):
        if pending is not None:
            group_end = int(
                np.searchsorted(
                    chunk["anchor"].to_numpy(), pending["anchor"][-1].as_py(), "right"
                )
            )
            pending = pa.concat_batches([pending, chunk.slice(0, group_end)])
            chunk = chunk.slice(group_end)
            if not len(chunk):
                continue
            yield pending
        pending = chunk
    if pending is not None:
        yield pending


def _merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the overlapping and adjacent spans of each row."""
    spans, counts = arrays.flatten_lists(batch["spans"])
    row_offsets = arrays.row_indices(counts) << 32
    starts, ends = arrays.merge_spans(
        *(row_offsets + spans.field(name).to_numpy() for name in ("start", "end"))
    )
    merged = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    span_lists = arrays.to_list_array(
        np.searchsorted(starts >> 32, np.arange(len(batch) + 1)), merged
    )
    return batch.select(_KEY_COLUMNS).append_column("spans", span_lists)
