"""Represent each distinct text as a set of word shingles, ordered by ascending corpus frequency.

A corpus has about as many shingles as words, too many to shuffle as rows, so texts are grouped into blocks. Each block
pre-aggregates its shingle counts and shuffles them, packed at four bytes per value, to buckets of bounded size. Each
bucket sums its counts and returns to each block the shingles that occur more than once, with their approximate
frequency. A shingle takes one entry per block regardless of its frequency.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.llm import arrays
from watchloom.llm.frames import annotate
from watchloom.llm.texts import Texts
from watchloom.session import shuffle_partitions
from watchloom.storage.scratch import materialize, materialize_with_metrics

BLOCK_BYTES = 6 << 20
SIGNATURE_WORDS = 8

# A token stores a shingle's hash in this many low bits and its log frequency in the bits above.
_HASH_BITS = 57
_SET_SCHEMA = """
    digest binary, text_id bigint, size bigint, shared bigint, tokens binary, prefix array<bigint>,
    signature array<bigint>
"""


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of a text, which identifies exact duplicates."""
    return F.unhex(F.sha2(text, 256))


def build_ordered_sets(
    docs: DataFrame,
    shingle_words: int,
    threshold_percent: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per distinct non-null ``text``, with its ``digest``, a ``text_id`` and its shingle set ``size``.

    Shingles unique to a text sort first and are only counted. The remaining ``shared`` shingles are stored in
    ``tokens`` as packed, sorted 64-bit integers. Two sets with a similarity of at least ``threshold_percent`` share a
    token within a short ``prefix`` of each (prefix filtering). A text whose prefix contains only unique shingles cannot
    match any other, so its ``tokens`` and ``prefix`` are empty. Each token flips one bit of the ``signature``, so the
    Hamming distance between two signatures is a lower bound on the number of tokens in which the sets differ.
    """
    texts = (
        docs.select("text")
        .dropna()
        .distinct()
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    blocks = annotate(
        texts,
        texts.columns,
        lambda _, ids: [pa.repeat(ids[0], len(ids))],
        "block bigint",
        texts.columns,
        block_bytes,
    )
    blocks, metrics = materialize_with_metrics(
        blocks, size=F.sum(F.octet_length("text"))
    )
    n_buckets = max(
        shuffle_partitions(docs.sparkSession), (metrics["size"] or 0) // block_bytes
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(arrays.is_run_start(batch["block"].to_numpy()))
            for start, end in pairwise([*starts, len(batch)]):
                yield _count_block(
                    batch.slice(start, end - start), shingle_words, n_buckets
                )

    def order_shingles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _order_block(
            block, frequencies, shingle_words, threshold_percent, n_buckets
        )

    counts = blocks.drop("text_id").mapInArrow(
        count_shingles, "block bigint, bucket bigint, slots binary, counts binary"
    )
    frequencies = counts.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts,
        "block bigint, bucket bigint, slots binary, levels binary",
    )
    by_block = blocks.withColumn("digest", digest("text")).groupBy("block")
    return by_block.cogroup(materialize(frequencies).groupBy("block")).applyInArrow(
        order_shingles, _SET_SCHEMA
    )


def build_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the per-text offsets.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    words = texts.ascii_lower().words()
    # Zero-pad each text so that its shingles do not extend into the next.
    text_starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + shingle_words * (len(texts) + 1), np.uint64)
    padded[arrays.concat_ranges(text_starts, words.counts)] = words.hashes()
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for position in range(shingle_words):
        hashes ^= hashes >> 29
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[position : position + len(hashes)]

    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    hashes = hashes[arrays.concat_ranges(text_starts, counts)]
    offsets = arrays.lengths_to_offsets(counts)
    _sort_rows(hashes, offsets)
    is_first = arrays.is_run_start(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _counter_ids(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack a bucket into the high 32 bits and a slot into the low 32. Collisions only affect shingle order."""
    return ((hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        Texts(values.view(np.uint8), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def _count_block(
    block: pa.RecordBatch, shingle_words: int, n_buckets: int
) -> pa.RecordBatch:
    hashes, _ = build_shingle_sets(Texts.of(block["text"]), shingle_words)
    counters, counts = np.unique(_counter_ids(hashes, n_buckets), return_counts=True)
    starts = np.flatnonzero(arrays.is_run_start(counters >> 32))
    offsets = np.append(starts, len(counters))
    columns = {
        "block": pa.repeat(block["block"][0], len(starts)),
        "bucket": counters[starts] >> 32,
        "slots": _pack_binary(counters.astype(np.uint32), offsets),
        "counts": _pack_binary(counts.astype(np.uint32), offsets),
    }
    return pa.record_batch(columns)


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return each block's slots whose total count exceeds one, with the bit length of each total."""
    packed_slots = Texts.of(bucket["slots"])
    slots = packed_slots.data.view(np.uint32)
    counts = Texts.of(bucket["counts"]).data.view(np.uint32)
    order = arrays.stable_argsort(slots)
    offsets = np.append(np.flatnonzero(arrays.is_run_start(slots[order])), len(slots))
    log_counts = np.empty(len(slots), np.uint8)
    log_counts[order] = np.repeat(
        np.frexp(arrays.row_sums(counts[order], offsets))[1], np.diff(offsets)
    )
    is_shared = log_counts > 1
    offsets = arrays.lengths_to_offsets(is_shared)[
        packed_slots.offsets // slots.itemsize
    ]
    frequencies = {
        "slots": _pack_binary(slots[is_shared], offsets),
        "levels": _pack_binary(log_counts[is_shared], offsets),
    }
    return pa.table(
        {"block": bucket["block"], "bucket": bucket["bucket"], **frequencies}
    ).filter(np.diff(offsets) > 0)


def _order_block(
    block: pa.Table,
    frequencies: pa.Table,
    shingle_words: int,
    threshold_percent: int,
    n_buckets: int,
) -> pa.Table:
    hashes, offsets = build_shingle_sets(Texts.of(block["text"]), shingle_words)
    log_counts = Texts.of(frequencies["levels"])
    slots = Texts.of(frequencies["slots"]).data.view(np.uint32)
    counters = (
        np.repeat(frequencies["bucket"].to_numpy(), log_counts.lengths) << 32 | slots
    )
    counter_indices = (
        pc.index_in(_counter_ids(hashes, n_buckets), pa.array(counters))
        .fill_null(-1)
        .to_numpy()
    )

    sizes = np.diff(offsets)
    n_shared = arrays.row_sums(counter_indices >= 0, offsets, np.int64)
    min_overlap = np.maximum(-(-sizes * threshold_percent // 100), 1)
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
    is_token = (counter_indices >= 0) & np.repeat(prefix_lengths > 0, sizes)
    tokens = log_counts.data[counter_indices[is_token]].astype(np.int64) << _HASH_BITS
    tokens |= (hashes[is_token] >> 64 - _HASH_BITS).view(np.int64)
    offsets = arrays.lengths_to_offsets(n_shared * (prefix_lengths > 0))
    _sort_rows(tokens, offsets)
    n_bits = 64 * SIGNATURE_WORDS
    flip_counts = np.bincount(
        n_bits * arrays.row_indices(np.diff(offsets)) + tokens % n_bits,
        minlength=n_bits * len(block),
    )
    columns = {
        "digest": block["digest"],
        "text_id": block["text_id"],
        "size": sizes,
        "shared": n_shared,
        "tokens": _pack_binary(tokens, offsets),
        "prefix": arrays.to_list_array(
            arrays.lengths_to_offsets(prefix_lengths),
            tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)],
        ),
        "signature": arrays.to_list_array(
            SIGNATURE_WORDS * np.arange(len(block) + 1),
            np.packbits(flip_counts % 2).view("i8"),
        ),
    }
    return pa.table(columns)
