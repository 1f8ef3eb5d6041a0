"""FM-index (Ferragina and Manzini, 2000) for a single shard. All methods are vectorized over arrays of queries."""

import numpy as np

from watchloom.llm import arrays

SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            (packed, np.zeros(8 - len(packed) % 8, np.uint8))
        ).view("<u8")
        self._ones_before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout: one bit vector per level, with all left children first."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_right = symbols & (1 << bit) != 0
            self._levels.append((1 << bit, RankBitVector(is_right)))
            symbols = np.concatenate(
                (symbols.compress(~is_right), symbols.compress(is_right))
            )
        leaf_starts = np.flatnonzero(arrays.is_run_start(symbols))
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for bit_mask, level in self._levels:
            positions = self._in_child(level, positions, symbols & bit_mask != 0)
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for bit_mask, level in self._levels:
            is_right = level.at(positions)
            symbols += is_right * bit_mask
            positions = self._in_child(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _in_child(
        level: RankBitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_right, level.zeros + ones, positions - ones)


class FmIndex:
    """The Burrows-Wheeler transform of a sequence, stored in a wavelet tree, plus a sampled suffix array.

    The sequence must end with a unique 0 sentinel. A **row** is an index into its suffix array.
    """

    def __init__(
        self, symbols: np.ndarray, sample_every: int = SUFFIX_SAMPLE_INTERVAL
    ) -> None:
        suffix_array = _sort_suffixes(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._first_rows = arrays.lengths_to_offsets(np.bincount(symbols))
        is_sampled = suffix_array % sample_every == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the first row and match count of each pattern ``symbols[end - length:end]`` using backward search.

        Symbols that do not occur in the indexed sequence must be passed as -1.
        """
        bounds = np.zeros((2, len(ends)), np.int64)
        bounds[1] = self._first_rows[-1]
        active_idx = np.arange(len(ends))
        for n_matched in range(lengths.max(initial=0)):
            symbol = symbols[ends[active_idx] - n_matched - 1]
            bounds[:, active_idx[symbol < 0]] = 0
            active_idx = active_idx[symbol >= 0]
            symbol = symbol[symbol >= 0]
            new_bounds = self._first_rows[symbol] + self._preceding.rank(
                symbol, bounds[:, active_idx]
            )
            bounds[:, active_idx] = new_bounds
            active_idx = active_idx[
                (new_bounds[0] < new_bounds[1]) & (lengths[active_idx] > n_matched + 1)
            ]
            if not len(active_idx):
                break
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Find the start position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending_idx, steps = np.arange(len(rows)), 0
        while len(pending_idx):
            is_sampled = self._is_sampled.at(rows)
            positions[pending_idx[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            pending_idx = pending_idx[~is_sampled]
            rows = self._first_rows[symbols] + ranks
            steps = steps + 1
        return positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. For word sequences, few ties remain after two rounds."""
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    keys, prefix_len = symbols, 1
    while len(tied_rows):
        order = arrays.stable_argsort(keys)
        suffix_array[tied_rows] = starts = suffix_array[tied_rows][order]
        is_group_start = arrays.is_run_start(keys[order])
        ranks[starts] = np.maximum.accumulate(tied_rows * is_group_start)
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied_rows = tied_rows.compress(still_tied)
        starts = starts.compress(still_tied)
        keys = ranks[starts] * size + ranks[starts + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array
