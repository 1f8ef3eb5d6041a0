"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted longest common prefix (PLCP) arrays
(Kärkkäinen, Manzini and Puglisi, 2009). A text is an array of small integers ending with a unique 0 sentinel.
"""

import numpy as np

from watchloom.llm import arrays

_EMPTY = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    A suffix is **S-type** if it sorts before the next suffix and **L-type** otherwise. An **LMS** (leftmost S-type)
    suffix is an S-type suffix preceded by an L-type one. Inducing from the LMS suffixes in any order sorts the LMS
    substrings. Their ranks form a reduced text, at most half as long, which is sorted recursively. A second induction
    from the resulting LMS order sorts all suffixes.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate(([False], is_s_type[1:] > is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)
    forward = _InductionScan(text, ~is_s_type)
    backward = _InductionScan(text.max() - text, is_s_type & (text > 0))

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes = forward.induce(seeds)
        return l_suffixes, backward.induce(l_suffixes[::-1])[::-1]

    _, partially_sorted = induce(
        lms_positions[arrays.stable_argsort(text[lms_positions])]
    )
    order = (
        np.cumsum(is_lms, dtype=np.int32).take(
            partially_sorted.compress(is_lms.take(partially_sorted))
        )
        - 1
    )
    order = np.concatenate(([len(lms_positions) - 1], order))
    lms_ranks = _rank_lms_substrings(text, lms_positions, order)
    if lms_ranks[order[-1]] + 1 < len(lms_ranks):
        order = build_suffix_array(lms_ranks)

    l_suffixes, s_suffixes = induce(lms_positions[order])
    segment_sizes = np.column_stack(
        (forward.bucket_sizes, backward.bucket_sizes[::-1])
    ).ravel()
    is_l_slot = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    suffix_array = np.full(len(text), len(text) - 1, np.int32)
    suffix_array[1:][is_l_slot], suffix_array[1:][~is_l_slot] = l_suffixes, s_suffixes
    return suffix_array


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's lexicographic predecessor and the length of their longest common prefix.

    If the same symbol precedes both suffixes, the LCP is reducible: it equals the previous position's LCP minus one.
    Only irreducible values are computed by direct comparison.
    """
    positions = np.arange(len(text), dtype=np.int32)
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    starts = np.flatnonzero(prev_symbols != prev_symbols.take(predecessors))

    symbols_per_word = 8 // text.itemsize
    padded = np.concatenate((text, np.zeros(symbols_per_word, text.dtype)))
    words = np.ndarray(len(text), "<u8", padded, strides=(text.itemsize,))
    match_ends = np.zeros(len(text), np.int32)
    left = starts
    right = predecessors[starts].astype(np.intp)
    while len(starts):
        diff_bits = words[left] ^ words[right]
        n_equal_bits = np.bitwise_count(~diff_bits & diff_bits - 1)
        match_ends[starts] = left + n_equal_bits // (8 * text.itemsize)
        active = np.flatnonzero(diff_bits == 0)
        starts = starts[active]
        left = left[active] + symbols_per_word
        right = right[active] + symbols_per_word
    return predecessors, np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. All suffixes in a run of equal symbols share the type of the last one."""
    run_starts = np.flatnonzero(arrays.is_run_start(text))
    symbols = text[run_starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True),
        np.diff(run_starts, append=len(text)),
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring. Equal substrings must be adjacent in ``order``."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    same_len = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    positions = arrays.concat_ranges(starts[same_len], lengths[same_len])
    differs = (
        text[positions]
        != text[
            positions
            + np.repeat(starts[same_len - 1] - starts[same_len], lengths[same_len])
        ]
    )
    is_new = np.ones(len(order), bool)
    is_new[same_len] = np.logical_or.reduceat(
        differs, arrays.lengths_to_offsets(lengths[same_len])[:-1]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


class _InductionScan:
    """An induced sorting pass in one direction: scanning suffix ``i`` appends suffix ``i - 1`` to the latter's bucket.

    All slots before the next empty one are final, so they are scanned as a batch. Each suffix is still processed once.
    """

    def __init__(self, buckets: np.ndarray, is_induced: np.ndarray) -> None:
        self._buckets = buckets
        self.bucket_sizes = np.bincount(
            buckets.compress(is_induced), minlength=int(buckets.max()) + 1
        )
        self._bucket_before = np.roll((buckets + 1) * is_induced - 1, 1)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Return the induced suffixes in scan order. Within each bucket, seeds are scanned after induced suffixes."""
        seeds = seeds.compress(self._bucket_before.take(seeds) >= 0)
        seed_counts = np.bincount(
            self._buckets.take(seeds), minlength=len(self.bucket_sizes)
        )
        segment_sizes = np.column_stack((self.bucket_sizes, seed_counts)).ravel()
        is_seed = np.repeat(np.arange(len(segment_sizes)) % 2 == 1, segment_sizes)
        slots = np.full(len(is_seed) + 1, _EMPTY, np.int32)
        slots[:-1][is_seed] = seeds
        next_free = arrays.lengths_to_offsets(segment_sizes)[:-1:2].copy()

        cursor, window_size = 0, 1
        while cursor < len(is_seed):
            window = slots[cursor : cursor + window_size]
            min_idx = window.argmin()
            batch = window[:min_idx] if window[min_idx] == _EMPTY else window
            cursor = cursor + len(batch)
            window_size = 4 * len(batch) + 1024

            buckets = self._bucket_before.take(batch)
            inducing_idx = (buckets >= 0).nonzero()[0]
            packed = buckets[inducing_idx].astype(np.int64) << 32 | inducing_idx
            packed.sort()
            buckets = packed >> 32
            indices = np.arange(len(packed))
            targets = (
                next_free[buckets]
                + indices
                - np.maximum.accumulate(indices * arrays.is_run_start(buckets))
            )
            slots[targets] = batch[packed & 0xFFFFFFFF] - 1
            np.add.at(next_free, buckets, 1)
        return slots[:-1].compress(~is_seed)
