"""Detects benchmark passages in training documents to prevent test set leakage.

Each task splits its documents into shards and builds a word-level FM-index per shard. Backward search finds the
benchmark n-grams, their occurrences are located, and overlapping matches are merged into removal spans. Documents
are never shuffled, so duplicates and common passages cause no task skew.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.llm import arrays
from watchloom.llm.fm_index import FmIndex
from watchloom.llm.frames import BroadcastModel, annotate, exclude_names
from watchloom.llm.texts import SPANS_TYPE, Texts, Words
from watchloom.storage.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_MATCH_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_TYPE}, clean_text string"
# In a shard's index, symbol 0 terminates the shard and 1 terminates a document, so no match crosses documents.
_DOCUMENT_END, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class _BenchmarkWindows:
    """N-gram windows of a block of benchmark items. Window ``i`` is ``words[ends[i] - lengths[i]:ends[i]]``."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag every word in the documents' ``text`` that is covered by a matching benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item; a shorter item with at least one word is a single window.

    Null or empty text has no words, and an oversized text gets its own shard. Each row of ``docs_df`` produces one
    output row, including duplicates. Item ids are deduplicated; items with a null id still match but are not listed.
    An empty benchmark yields no matches. Other columns are ignored, and an output column overwrites a ``keep``
    column of the same name.

    Args:
        benchmark_df: benchmark items, with columns ``item_id`` and ``text``.
        keep: columns of ``docs_df`` to pass through.
        block_bytes: maximum size of benchmark text per broadcast. A larger benchmark requires one materialized pass
            over the documents per block.

    Returns:
        The ``keep`` columns; ``n_words``; ``n_hit``; the matched ``item_ids``, as sorted strings; the merged removal
        ``spans`` as UTF-8 byte offsets; ``clean_text`` with those spans removed (null for null text); and
        ``contaminated``, true if at least one word and at least ``threshold_percent`` of all words match.
    """
    blocks = _iter_item_blocks(benchmark_df, block_bytes)
    block = next(blocks)
    prior_matches = (F.array().cast(SPANS_TYPE), F.array().cast("array<string>"))
    for next_block in blocks:
        passthrough_cols = ["text", *exclude_names(keep, ["text"])]
        docs_df = materialize(
            _search_documents(
                docs_df,
                prior_matches,
                _build_windows(block, window_words),
                passthrough_cols,
                shard_bytes,
            )
        )
        block = next_block
        prior_matches = (F.col("spans"), F.col("item_ids"))
    matches_df = _search_documents(
        docs_df, prior_matches, _build_windows(block, window_words), keep, shard_bytes
    )
    meets_threshold = 100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    return matches_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def _iter_item_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield benchmark items in size-bounded blocks. Always yields at least one block, which may be empty."""
    block, size = [], 0
    nonempty_df = benchmark_df.filter("text != ''").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    for item_id, text in nonempty_df.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def _words(texts: Texts) -> Words:
    lower = texts.ascii_lower()
    return lower.words(
        lower.between("a", "z") | lower.between("0", "9") | (lower.data >= 0x80)
    )


def _build_windows(
    block: list[tuple[str | None, bytes]], window_words: int
) -> _BenchmarkWindows:
    words = _words(Texts.of(pa.array([text for _, text in block], pa.large_binary())))
    word_ids, vocabulary = words.encoded()
    lengths = np.minimum(words.counts, window_words)
    window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    ends = arrays.concat_ranges(words.offsets[:-1] + lengths, window_counts)
    item_indices = arrays.row_indices(window_counts)
    item_ids = pa.array([item_id for item_id, _ in block], pa.string())
    return _BenchmarkWindows(
        vocabulary, word_ids, ends, lengths[item_indices], item_indices, item_ids
    )


def _search_documents(
    docs_df: DataFrame,
    prior_matches: tuple[Column, Column],
    windows: _BenchmarkWindows,
    keep: Sequence[str],
    shard_bytes: int,
) -> DataFrame:
    """Run one search pass over the documents, merging in the spans and item ids from prior passes."""
    broadcast_windows = BroadcastModel(docs_df.sparkSession, windows)
    matches_df = annotate(
        docs_df,
        ["text", *prior_matches],
        lambda *shard: _search_shard(*shard, broadcast_windows.value),
        _MATCH_SCHEMA,
        keep,
        shard_bytes,
    )
    return matches_df.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )


def _search_shard(
    column: pa.Array,
    prior_spans: pa.Array,
    prior_ids: pa.Array,
    windows: _BenchmarkWindows,
) -> tuple:
    texts = Texts.of(column)
    words = _words(texts)
    word_ids, vocabulary = words.encoded()
    word_to_doc = arrays.row_indices(words.counts)
    word_positions = np.arange(len(word_ids)) + word_to_doc
    symbols = np.full(len(word_ids) + len(texts) + 1, _DOCUMENT_END, np.int32)
    symbols[word_positions], symbols[-1] = word_ids + _FIRST_WORD, 0

    symbol_lookup = (
        pc.add(pc.index_in(windows.vocabulary, vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    positions, lengths, ngram_ids, ngram_to_items = _locate_occurrences(
        FmIndex(symbols), symbol_lookup[windows.words], windows
    )

    doc_indices, ngram_ids = arrays.distinct_pairs(
        word_to_doc[np.searchsorted(word_positions, positions)], ngram_ids
    )
    item_indices, counts = arrays.flatten_lists(ngram_to_items.take(ngram_ids))
    doc_indices, item_indices = arrays.distinct_pairs(
        np.repeat(doc_indices, counts), item_indices.to_numpy()
    )
    new_ids = arrays.to_list_array(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
        windows.item_ids.take(item_indices),
    )
    item_ids = [
        old + new
        for old, new in zip(prior_ids.to_pylist(), new_ids.to_pylist(), strict=True)
    ]

    prior_starts, prior_ends = texts.spans_of(prior_spans)
    span_starts, span_ends = arrays.merge_spans(
        np.concatenate(
            (positions, word_positions[np.searchsorted(words.starts, prior_starts)])
        ),
        np.concatenate(
            (
                positions + lengths,
                word_positions[np.searchsorted(words.ends, prior_ends)] + 1,
            )
        ),
    )
    first_word = np.searchsorted(word_positions, span_starts)
    span_lengths = span_ends - span_starts
    byte_spans = words.starts[first_word], words.ends[first_word + span_lengths - 1]
    n_hit = np.bincount(word_to_doc[first_word], span_lengths, len(texts))
    clean_text = pc.if_else(
        column.is_valid(), texts.without(*byte_spans).to_arrow(), None
    )
    return words.counts, n_hit, item_ids, texts.spans_column(*byte_spans), clean_text


def _locate_occurrences(
    index: FmIndex, symbols: np.ndarray, windows: _BenchmarkWindows
) -> tuple:
    """Return the position, length and n-gram id of each occurrence, and the items containing each n-gram.

    Duplicate windows are located only once.
    """
    first_rows, counts = index.search(symbols, windows.ends, windows.lengths)
    matched_windows = np.flatnonzero(counts)
    dedup_keys = first_rows[matched_windows] << 32 | windows.lengths[matched_windows]
    _, unique_indices, window_to_ngram = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    item_ngram_ids, item_indices = arrays.distinct_pairs(
        window_to_ngram, windows.items[matched_windows]
    )
    ngram_to_items = arrays.to_list_array(
        np.searchsorted(item_ngram_ids, np.arange(len(unique_indices) + 1)),
        item_indices,
    )

    distinct_windows = matched_windows[unique_indices]
    positions = index.locate(
        arrays.concat_ranges(first_rows[distinct_windows], counts[distinct_windows])
    )
    ngram_ids = arrays.row_indices(counts[distinct_windows])
    return (
        positions,
        windows.lengths[distinct_windows][ngram_ids],
        ngram_ids,
        ngram_to_items,
    )
