"""Exact top-k maximum inner product search, with vectors grouped by norm.

The vectors are range-partitioned into shards by descending norm. Every query searches the first shard to get a score
threshold, and is then sent only to the shards whose norms are large enough to reach it. Each task joins one bounded
block of queries with one bounded shard, and prunes further within its buckets (``norm_buckets``). No vector is
collected or broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchloom.llm import arrays, norm_buckets
from watchloom.llm.frames import run_checkpointed
from watchloom.storage.scratch import materialize

SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 20

# Maximum number of bands (ranges of consecutive shards). Tasks receive the largest norm in each band.
_BANDS = 1024
_CANDIDATE_SCHEMA = (
    "row bigint, scores array<bigint>, ids array<bigint>, floor bigint, last_shard int"
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component.
    """
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    shard_values: int = SHARD_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """For each query row, find the ``k`` other rows whose integer ``vector`` has the largest inner product with its own.

    Ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns them all. Rows with a null
    id, vector or component are dropped. Shorter or empty vectors are zero-padded. Duplicate rows are treated as
    separate rows and can match each other. Other columns are ignored. Raises ``OverflowError`` if the norms are so
    large that an inner product could exceed 64 bits.

    Args:
        is_query: predicate that selects the query rows of ``vectors``.
        shard_values, block_values: approximate number of candidate and query components a task holds at once.

    Returns:
        ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``.
    """
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast("array<bigint>"),
        norm.alias("length"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    return run_checkpointed(
        vectors.sparkSession,
        lambda: _search_top_k(rows.dropna(), k, shard_values, block_values),
    )


def _search_top_k(
    vectors: DataFrame, k: int, shard_values: int, block_values: int
) -> DataFrame:
    n_vectors, n_queries, n_dims = vectors.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))
    ).first()
    n_dims = n_dims or 1
    n_shards = n_vectors * n_dims // shard_values + 1
    n_blocks = n_queries * n_dims // block_values + 1
    partitioned = vectors.repartitionByRange(n_shards, F.desc("length"), "vec_id")
    sharded = materialize(
        partitioned.withColumns(
            {"shard": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    bands = sharded.groupBy(F.floor(F.col("shard") / (n_shards // _BANDS + 1)))
    bands = sorted(
        band[1:]
        for band in bands.agg(F.min("shard"), F.max("shard"), F.max("length")).collect()
    )
    (first_shard, *_), band_ends, max_norms = zip(*bands or [(0, 0, 0.0)], strict=True)
    if max_norms[0] ** 2 >= 2**63 * (1 - norm_buckets.SLACK):
        raise OverflowError("inner products of these vectors may exceed 64 bits")

    def search_cogroup(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        queries = norm_buckets.Vectors(_to_matrix(query_block["vector"], n_dims))
        self_indices = (
            pc.index_in(query_block["row"], shard["row"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        values = _to_matrix(shard["vector"], n_dims)
        ids = shard["vec_id"].to_numpy()
        top_matches = norm_buckets.search(
            queries, self_indices, query_block["floor"].to_numpy(), values, ids, k
        )
        has_score = top_matches.scores != norm_buckets.NO_SCORE
        offsets = arrays.lengths_to_offsets(has_score.sum(axis=1))
        min_norms = norm_buckets.min_required_norms(
            top_matches.thresholds, queries.lengths
        )
        last_shards = np.array(band_ends, np.int32)[
            np.searchsorted(np.negative(max_norms), -min_norms, "right") - 1
        ]
        match_lists = [
            arrays.to_list_array(offsets, matrix[has_score])
            for matrix in (top_matches.scores, top_matches.ids)
        ]
        columns = [
            query_block["row"],
            *match_lists,
            top_matches.thresholds,
            last_shards,
        ]
        return pa.table(columns, ["row", "scores", "ids", "floor", "last_shard"])

    def search_shards(shard_queries: DataFrame, candidates: DataFrame) -> DataFrame:
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
        names = ["shard", "block", "row", "vec_id", "vector"]
        replicated = candidates.select(
            "shard", block_ids, "row", "vec_id", "vector"
        ).toDF(*names)
        cogrouped = shard_queries.groupBy("shard", "block").cogroup(
            replicated.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(search_cogroup, _CANDIDATE_SCHEMA)

    queries = sharded.filter("is_query").select(
        "row", "vector", F.pmod(F.hash("row"), F.lit(n_blocks)).alias("block")
    )
    first_pass_queries = queries.withColumns(
        {"shard": F.lit(first_shard), "floor": F.lit(norm_buckets.NO_SCORE)}
    )
    first_pass = materialize(
        search_shards(first_pass_queries, sharded.filter(F.col("shard") == first_shard))
    )

    last_shard = first_pass.agg(F.max("last_shard")).first()[0] or first_shard
    pending_queries = queries.join(
        first_pass.filter(F.col("last_shard") > first_shard).drop("scores", "ids"),
        "row",
    )
    second_pass_queries = pending_queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(first_shard + 1), "last_shard"))
    )
    second_pass = search_shards(
        second_pass_queries,
        sharded.filter(F.col("shard").between(first_shard + 1, last_shard)),
    )

    matches = (
        first_pass.union(second_pass)
        .select("row", F.inline(F.arrays_zip("ids", "scores")))
        .toDF("row", "vec_id", "score")
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    query_ids = sharded.filter("is_query").select(
        "row", F.col("vec_id").alias("query_id")
    )
    top_k = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k.join(query_ids, "row").select("query_id", "rank", "vec_id", "score")


def _to_matrix(column: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    values, lengths = arrays.flatten_lists(column)
    matrix = np.zeros((len(lengths), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = values.to_numpy()
    return matrix
