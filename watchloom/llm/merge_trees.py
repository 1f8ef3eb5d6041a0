"""Byte-pair encoding (BPE) merges, using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores the rank of the pair starting at symbol ``i``, with ``i`` packed into the low bits. Each internal node
stores the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates three leaves,
each in logarithmic time, and merging stops when the root no longer holds a valid rank.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from watchloom.llm import arrays

# Words of up to this many symbols are merged in vectorized batches. Longer ones are too rare to amortize the overhead.
_MIN_VECTORIZED_SIZE = 64
_SYMBOLS_PER_BATCH = 1 << 17
_DELETED = -1


class Merges:
    """BPE merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        self._no_rank = len(merges)
        self._pairs = pd.Index(np.fromiter(self._ranks, np.int64))
        self._pair_ranks = np.array([*self._ranks.values(), self._no_rank])

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word until no mergeable pair remains. Return the tokens and the new word offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        for depth in range(1, _MIN_VECTORIZED_SIZE.bit_length()):
            word_indices = np.flatnonzero(
                (lengths > 1 << depth - 1) & (lengths <= 1 << depth)
            )
            for start in range(0, len(word_indices), _SYMBOLS_PER_BATCH >> depth):
                batch = word_indices[start : start + (_SYMBOLS_PER_BATCH >> depth)]
                positions = arrays.concat_ranges(offsets[batch], lengths[batch])
                symbols[positions] = self._merge_many(
                    symbols[positions], lengths[batch], depth
                )
        for word_idx in np.flatnonzero(lengths > _MIN_VECTORIZED_SIZE):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[span] = self._merge_one(symbols[span].tolist())
        keep_mask = symbols != _DELETED
        return symbols[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]

    def _merge_many(
        self, flat_symbols: np.ndarray, lengths: np.ndarray, depth: int
    ) -> np.ndarray:
        """Merge a batch of words in lockstep, with one tree per word. Consumed symbols are set to ``_DELETED``.

        Each word occupies ``2 * width`` slots in every array: either its tree nodes, or padding followed by its symbols
        aligned with the leaves. The padding acts as a sentinel neighbor for the first and last symbol.
        """
        width = 1 << depth
        tree_offsets = np.arange(len(lengths)) * 2 * width
        positions = arrays.concat_ranges(tree_offsets + width, lengths)
        symbols = np.full(2 * width * len(lengths) + 1, _DELETED)
        symbols[positions] = flat_symbols
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos = np.arange(-1, len(symbols) - 1)
        no_merge_key = self._no_rank << depth

        def leaf_key(pos: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                symbols[pos] << 32 | symbols[next_pos[pos]]
            )
            return self._pair_ranks[pair_indices] << depth | pos & width - 1

        def update(pos: np.ndarray, keys: np.ndarray | int) -> None:
            tree[pos], tree_offset, node = keys, pos & -2 * width, pos & 2 * width - 1
            for _ in range(depth):
                keys = np.minimum(keys, tree[pos ^ 1])
                node = node >> 1
                pos = tree_offset + node
                tree[pos] = keys

        tree = np.full(len(symbols) - 1, no_merge_key)
        tree[positions] = leaf_key(positions)
        nodes = tree.reshape(-1, 2 * width)
        for level_start in (width >> level for level in range(1, depth + 1)):
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(tree_offsets := tree_offsets[tree[tree_offsets + 1] < no_merge_key]):
            roots = tree[tree_offsets + 1]
            left = tree_offsets + width + (roots & width - 1)
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[roots >> depth], _DELETED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            predecessors = prev_pos[left[left > tree_offsets + width]]
            update(right, no_merge_key)
            update(left, leaf_key(left))
            update(predecessors, leaf_key(predecessors))
        return symbols[positions]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge a single word of any length. Consumed symbols are set to ``_DELETED``."""
        size = len(symbols)
        depth = (len(symbols) - 1).bit_length()
        width = 1 << depth
        no_merge_key = self._no_rank << depth
        symbols.append(_DELETED)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def leaf_key(pos: int) -> int:
            return (
                self._ranks.get(
                    symbols[pos] << 32 | symbols[next_pos[pos]], self._no_rank
                )
                << depth
                | pos
            )

        def update(pos: int, key: int) -> None:
            node = width + pos
            while node and tree[node] != key:
                tree[node] = key
                key, node = min(key, tree[node ^ 1]), node >> 1

        tree = (
            [no_merge_key] * width
            + [leaf_key(pos) for pos in range(size)]
            + [no_merge_key] * (width - size)
        )
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < no_merge_key:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _DELETED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update(right, no_merge_key)
            update(left, leaf_key(left))
            if left:
                update(prev_pos[left], leaf_key(prev_pos[left]))
        return symbols[:size]
