"""Exact top-k inner product search within one shard, using LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the product of two norms and a cosine. Within a bucket of vectors with similar norms, a query's
score threshold therefore becomes a local cosine threshold. A threshold above 1 prunes the whole bucket. A high one
bounds each coordinate of a candidate to a narrow range. A low one allows only norm-based pruning.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from watchloom.llm import arrays

NO_SCORE = -np.iinfo(np.int64).max
# Bounds are relaxed by this tolerance so that rounding errors never prune a valid result.
SLACK = 1e-6

_BUCKET_ROWS = (32, 1024)
_BUCKET_LENGTH_RATIO = 0.9
_FOCUS_COORDINATES = 3
# Fetching one candidate from the coordinate index costs about this many inner products in a matrix multiplication.
_FETCH_COST = 8
_QUERIES_AT_ONCE = 1024


class Vectors:
    """Integer row vectors with their L2 norms and unit directions."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.floats = values.astype(np.float64)
        self.lengths = np.linalg.norm(self.floats, axis=1)
        self.directions = self.floats / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def focus(self) -> np.ndarray:
        """The indices of each direction's largest-magnitude coordinates, which give the tightest pruning bounds."""
        return np.argsort(-np.abs(self.directions), axis=1)[:, :_FOCUS_COORDINATES]

    @cached_property
    def by_coordinate(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted values and row indices per coordinate ``f``. Values are offset by ``4 * f`` to sort as one array."""
        shifted = self.directions.T + 4 * np.arange(self.values.shape[1])[:, None]
        order = np.argsort(shifted, axis=1)
        return np.take_along_axis(shifted, order, axis=1).ravel(), order.ravel()


class RunningTopK:
    """Tracks the top ``k`` scores per query, breaking ties by smaller id. Empty slots hold ``NO_SCORE``."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self._floors = min_scores
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    @property
    def thresholds(self) -> np.ndarray:
        """The minimum score a new candidate needs to enter each query's top ``k``."""
        return np.maximum(self._floors, self.scores[:, -1])

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top ``k`` with candidates and their exact scores."""
        kth_score = self.scores[query_idx, -1]
        kth_id = self.ids[query_idx, -1]
        qualifies = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        qualifies &= scores >= self._floors[query_idx]
        updated_queries = np.unique(query_idx[qualifies])
        k = self.scores.shape[1]
        query_idx = np.concatenate(
            (query_idx[qualifies], np.repeat(updated_queries, k))
        )
        ids = np.concatenate((ids[qualifies], self.ids[updated_queries].ravel()))
        scores = np.concatenate(
            (scores[qualifies], self.scores[updated_queries].ravel())
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_idx],
            scores[top_idx],
        )


def min_required_norms(thresholds: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
    """Return the minimum norm a vector needs to reach each query's threshold, or 0 if any vector could."""
    return np.maximum(thresholds, 0) / np.maximum(query_norms, 1) * (1 - SLACK)


def search(
    queries: Vectors,
    self_rows: np.ndarray,
    min_scores: np.ndarray,
    values: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> RunningTopK:
    """Find each query's top ``k`` inner products in ``values``, excluding self-matches and scores below its minimum."""
    top_k = RunningTopK(min_scores, k)
    for rows in _buckets(np.linalg.norm(values, axis=1)):
        bucket = Vectors(values[rows])
        min_norms = min_required_norms(top_k.thresholds, queries.lengths)
        active_queries = np.flatnonzero(min_norms <= bucket.lengths[0])
        if not len(active_queries):
            break
        for batch in np.array_split(
            active_queries, -(-len(active_queries) // _QUERIES_AT_ONCE)
        ):
            for query_idx, candidate_idx, scores in _search_bucket(
                queries, batch, min_norms[batch], bucket, k
            ):
                not_self = rows[candidate_idx] != self_rows[query_idx]
                top_k.offer(
                    query_idx[not_self],
                    ids[rows[candidate_idx[not_self]]],
                    scores[not_self],
                )
    return top_k


def _buckets(norms: np.ndarray) -> Iterator[np.ndarray]:
    """Yield buckets of row indices with similar norms, in descending norm order."""
    order = np.argsort(-norms, kind="stable")
    negated_norms, start = -norms[order], 0
    while start < len(order):
        n_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_LENGTH_RATIO, "right"
            )
            - start
        )
        size = int(np.clip(n_similar, *_BUCKET_ROWS))
        yield order[start : start + size]
        start += size


def _search_bucket(
    queries: Vectors, batch: np.ndarray, min_norms: np.ndarray, bucket: Vectors, k: int
) -> Iterator[tuple]:
    """Yield (query index, candidate index, inner product) arrays, using the cheaper pruning method for each query."""
    scan_counts = np.searchsorted(-bucket.lengths, -min_norms, "right")
    focus = queries.focus[batch]
    angles = np.arccos(np.clip(queries.directions[batch[:, None], focus], -1, 1))
    margin = np.where(
        min_norms > 0, np.arccos(min_norms / max(bucket.lengths[0], 1)), np.pi
    )[:, None]
    low = np.cos(np.minimum(angles + margin, np.pi)) - SLACK
    high = np.cos(np.maximum(angles - margin, 0)) + SLACK

    # A range spanning zero matches most directions, so only use the coordinate index for ranges that exclude zero.
    selective = np.flatnonzero(low[:, 0] * high[:, 0] > 0)
    if len(selective):
        index_keys, index_rows = bucket.by_coordinate
        start, end = (
            np.searchsorted(index_keys, bound[selective, 0] + 4 * focus[selective, 0])
            for bound in (low, high)
        )
        use_index = (end - start) * _FETCH_COST < scan_counts[selective]
        selective, start, counts = (
            selective[use_index],
            start[use_index],
            (end - start)[use_index],
        )
        batch_idx = np.repeat(selective, counts)
        candidate_idx = index_rows[arrays.concat_ranges(start, counts)]
        coordinates = bucket.directions[candidate_idx[:, None], focus[batch_idx]]
        feasible = (
            (low[batch_idx] <= coordinates) & (coordinates <= high[batch_idx])
        ).all(axis=1)
        yield _verify_pairs(
            queries, batch[batch_idx[feasible]], bucket, candidate_idx[feasible]
        )

    nonselective = np.setdiff1d(np.arange(len(batch)), selective, assume_unique=True)
    if len(nonselective):
        yield _verify_longest(
            queries, batch[nonselective], bucket, scan_counts[nonselective].max(), k
        )


def _verify_pairs(
    queries: Vectors, query_idx: np.ndarray, bucket: Vectors, candidate_idx: np.ndarray
) -> tuple:
    products = np.empty(len(query_idx), np.int64)
    for start in range(0, len(query_idx), _QUERIES_AT_ONCE):
        chunk = slice(start, start + _QUERIES_AT_ONCE)
        products[chunk] = np.einsum(
            "ij,ij->i",
            queries.values[query_idx[chunk]],
            bucket.values[candidate_idx[chunk]],
        )
    return query_idx, candidate_idx, products


def _verify_longest(
    queries: Vectors, batch: np.ndarray, bucket: Vectors, count: int, k: int
) -> tuple:
    """Score the bucket's first ``count`` rows and keep each query's top ``k + 1``, since one may be a self-match."""
    if queries.lengths[batch].max() * bucket.lengths[0] < 2**52:
        products = (queries.floats[batch] @ bucket.floats[:count].T).astype(np.int64)
    else:
        products = queries.values[batch] @ bucket.values[:count].T
    cutoff_idx = max(count - k - 1, 0)
    batch_idx, candidate_idx = np.nonzero(
        products >= np.partition(products, cutoff_idx, axis=1)[:, [cutoff_idx]]
    )
    return batch[batch_idx], candidate_idx, products[batch_idx, candidate_idx]
