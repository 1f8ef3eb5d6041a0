"""Batches of texts stored in one contiguous byte array for vectorized processing with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from watchloom.llm import arrays

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return Texts(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def ascii_lower(self) -> Texts:
        """Return the texts with A-Z converted to lowercase."""
        return Texts(
            self.data | self.between("A", "Z").view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return self.between("\t", "\r") | (self.data == ord(" "))

    def eight_bytes(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64, zero-padded after the last text."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Tokenize each text into maximal runs of the bytes in ``word_mask``, which defaults to non-whitespace."""
        word_mask = ~self.is_space() if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask > continues_word[:-1])
        ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return the texts with the given spans of ``data`` removed.

        Spans must be sorted, disjoint and non-empty, and must not cross text boundaries.
        """
        boundaries = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(self.data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)

    def spans_column(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted spans of ``data`` to one list per text, with positions relative to that text's start."""
        list_offsets = np.searchsorted(starts, self.offsets)
        text_starts = np.repeat(self.offsets[:-1], np.diff(list_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return arrays.to_list_array(list_offsets, spans)

    def spans_of(self, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text span lists to start and end positions in ``data``; the inverse of ``spans_column``."""
        spans, counts = arrays.flatten_lists(column)
        text_starts = np.repeat(self.offsets[:-1], counts)
        return (
            text_starts + spans.field("start").to_numpy(),
            text_starts + spans.field("end").to_numpy(),
        )


@dataclass(frozen=True)
class Words:
    """Words as disjoint byte spans of ``texts``. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def encoded(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning an index per word and the dictionary of distinct words."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)).ravel(), len(self.texts.data)
        )
        words_and_gaps = Texts(self.texts.data, boundaries).to_arrow()
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, deterministic across tasks."""
        lengths = self.ends - self.starts
        lengths = lengths if prefix_bytes is None else np.minimum(lengths, prefix_bytes)
        eight_bytes = self.texts.eight_bytes()

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return arrays.mix64(
                (eight_bytes[starts] << excess_bits)
                + remaining.view(np.uint64) * 0x9E3779B97F4A7C15
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * arrays.concat_ranges(
            np.ones_like(n_extra_chunks), n_extra_chunks
        )
        chunk_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += arrays.row_sums(
            chunk_hashes, arrays.lengths_to_offsets(n_extra_chunks), np.uint64
        )
        return hashes
