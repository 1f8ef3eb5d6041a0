"""Tests for top-k maximum inner product search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.made_up import table
from watchloom.llm import norm_buckets, queries
from watchloom.llm.inputs import EMBEDDINGS
from watchloom.llm.top_k import top_k_inner_products, quantize

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(vectors, query_stride, k):
    results = []
    for i, (query_id, query) in enumerate(vectors):
        if query_id % query_stride == 0:
            candidates = vectors[:i] + vectors[i + 1 :]
            ranked = sorted(
                (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
                for vec_id, vector in candidates
            )
            results += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:k], 1)
            ]
    return sorted(results)


def random_vectors(count, dim, sigma):
    """Generate integer vectors with random directions and log-normal norms with shape ``sigma``."""
    rng = np.random.default_rng(dim)
    directions = rng.normal(size=(count, dim))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return (directions * rng.lognormal(5, sigma, (count, 1))).astype(np.int64)


@pytest.mark.parametrize(
    ("width", "spread", "scale", "way"),
    [
        (2, 0.5, 1, "_verify_longest"),
        (8, 0.5, 1_000_003, "_verify_longest"),
        (2, 0.01, 1, "_verify_pairs"),
        (3, 0.01, 1_000_003, "_verify_pairs"),
    ],
)
def test_norm_and_coordinate_pruning_preserve_exact_results(
    width, spread, scale, way, monkeypatch
):
    vectors = random_vectors(9000, width, spread) * scale + 1
    verified_counts = {"_verify_pairs": 0, "_verify_longest": 0}
    for name in verified_counts:

        def verify_spy(
            query_vectors,
            query_indices,
            bucket,
            *args,
            name=name,
            verify=getattr(norm_buckets, name),
        ):
            verified_counts[name] += len(query_indices) * (
                args[0] if name == "_verify_longest" else 1
            )
            return verify(query_vectors, query_indices, bucket, *args)

        monkeypatch.setattr(norm_buckets, name, verify_spy)
    ids = np.arange(len(vectors))
    query_ids = np.arange(0, len(vectors), 200)
    min_scores = np.full(len(query_ids), norm_buckets.NO_SCORE)
    top_k = norm_buckets.search(
        norm_buckets.Vectors(vectors[query_ids]), query_ids, min_scores, vectors, ids, 5
    )
    expected = brute_force(list(enumerate(vectors.tolist())), 200, 5)
    assert list(zip(top_k.ids.ravel(), top_k.scores.ravel(), strict=True)) == [
        row[2:] for row in expected
    ]
    assert verified_counts[way] > 0
    assert sum(verified_counts.values()) < 0.2 * len(query_ids) * len(vectors)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_values": 150, "block_values": 60}],
    ids=["one cell", "many cells"],
)
def test_edge_cases_match_brute_force(spark, sizes):
    edge_cases = [*[[200, 200, 200]] * 150, [0, 0, 0], [], [900], [1, 2, 3, 4]]
    valid_rows = list(enumerate(random_vectors(300, 3, 0.5).tolist() + edge_cases))
    valid_rows += [(460, [-5, 7, 300])] * 2
    invalid_rows = [(None, [9, 9, 9]), (470, None), (480, [1000, None, 1])]
    result_df = top_k_inner_products(
        table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA),
        F.col("vec_id") % 10 == 0,
        5,
        **sizes,
    )
    assert rows(result_df) == brute_force(valid_rows, 10, 5)


def test_handles_fewer_than_k_rows(spark):
    vectors_df = table(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    assert rows(top_k_inner_products(vectors_df, F.lit(True), 5)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_k_inner_products(vectors_df.limit(0), F.lit(True), 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[-0.001, 0.999], None, [None], [math.nan], [-math.inf], []]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert [row[0] for row in df.select(quantize("vector", 256)).collect()] == [
        [-1, 255],
        *[None] * 4,
        [],
    ]


def test_sample_data_matches_brute_force(spark, sample_dir):
    embeddings = EMBEDDINGS.read(spark, sample_dir).collect()
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    assert rows(queries.exact_top_k(spark, sample_dir)) == brute_force(vectors, 50, 5)
