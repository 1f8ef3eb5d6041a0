"""Graph algorithms over materialized edge lists with ``source`` and ``target`` columns."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from watchloom.operators import fixed_point
from watchloom.operators.joins import lookup, repeated_lookup
from watchloom.storage.scratch import materialize, materialize_with_metrics

DAMPING = 0.85
EDGES_PER_BATCH = 1_000_000

_EDGE_COLUMNS = ("source", "target")
# Converging to these tolerances leaves every rank within 0.07% of its exact value.
_ABSOLUTE_TOLERANCE = 2e-4
_RELATIVE_TOLERANCE = 1e-6


def page_rank(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute ``in_links`` and the weighted ``rank`` of every ``node``. A node's outgoing ``weight``s must sum to 1.

    Each node gets 1 plus the damped contributions of its incoming edges, and the values are normalized to sum to 1 at
    the end. This is equivalent to redistributing the rank of dangling nodes evenly, without summing it every iteration.
    """
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "key")
    )
    nodes = materialize(
        endpoints.groupBy("key").agg(F.sum("is_target").alias("in_links"))
    )
    base_ranks = nodes.select("key", F.lit(1.0).alias("value"))
    damped_edges = edges.select(
        F.col("source").alias("key"),
        "target",
        (F.col("weight") * damping).alias("share"),
    )

    with repeated_lookup(damped_edges, "key") as join_edges:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            contributions = join_edges(ranks).selectExpr(
                "target AS key", "share * value AS value"
            )
            return contributions.union(base_ranks).groupBy("key").sum("value")

        ranks = fixed_point.solve(
            base_ranks, update_ranks, _ABSOLUTE_TOLERANCE, _RELATIVE_TOLERANCE
        )
    normalized_rank = F.col("value") / ranks.agg(F.sum("value")).scalar()
    return nodes.join(ranks, "key").select(
        F.col("key").alias("node"), "in_links", normalized_rank.alias("rank")
    )


def connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component`` (the smallest node in it) and ``component_size``.

    In each iteration, tasks find local components in batches of ``links_at_once`` edges, and every node is merged into
    the lowest-hashing node of its local components. Rehashing each iteration contracts any graph by a constant factor,
    so even a long chain needs only a logarithmic number of iterations.
    """
    merges, n_edges = [], edges.count()
    root_schema = StructType(
        [
            edges.schema["source"],
            StructField("turn", LongType()),
            edges.schema["target"],
        ]
    )
    while n_edges or not merges:
        hashes = (
            F.xxhash64(column, F.lit(len(merges))).alias(f"{column}_turn")
            for column in _EDGE_COLUMNS
        )
        # Scale the partition count to the remaining edges, since a task with more edges can merge more nodes.
        hashed_edges = edges.coalesce(n_edges // links_at_once + 1).select(
            *_EDGE_COLUMNS, *hashes
        )
        local_roots = hashed_edges.mapInArrow(
            partial(_find_local_components, links_at_once), root_schema
        )
        min_hash_root = F.min(F.struct("turn", "target"))["target"]
        merges.append(
            materialize(
                local_roots.groupBy("source").agg(min_hash_root).toDF("node", "group")
            )
        )
        for column in _EDGE_COLUMNS:
            edges = _relabel_nodes(edges, column, merges[-1])
        remaining_edges = edges.filter("source != target").select(
            F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS)
        )
        edges, metrics = materialize_with_metrics(
            remaining_edges.toDF(*_EDGE_COLUMNS).distinct(), size=F.count("*")
        )
        n_edges = metrics["size"]

    groups = merges.pop()
    for previous_groups in reversed(merges):
        groups = materialize(_relabel_nodes(previous_groups, "group", groups))
    components = groups.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(groups, components, "group", "inner").drop("group")


def _find_local_components(
    links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), links_at_once):
            buffered.append(batch.slice(start, links_at_once))
            if sum(map(len, buffered)) >= links_at_once:
                yield _find_component_roots(pa.concat_batches(buffered))
                buffered = []
    if buffered:
        yield _find_component_roots(pa.concat_batches(buffered))


def _find_component_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node (``source``) to the node (``target``) with the lowest hash (``turn``) in its local component."""
    endpoints = pa.concat_arrays(
        [edges[column] for column in _EDGE_COLUMNS]
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices.to_numpy()] = np.concatenate(
        [edges[f"{column}_turn"].to_numpy() for column in _EDGE_COLUMNS]
    )
    order = np.argsort(hashes)
    # Union-find with nodes numbered in hash order: attach each root to its lowest adjacent root.
    pairs = np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)
    roots = np.arange(len(order))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch(
        {"source": nodes, "turn": hashes[order][roots], "target": nodes.take(roots)}
    )


def _relabel_nodes(df: DataFrame, column: str, node_groups: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the group it was merged into, if any."""
    joined = lookup(df, node_groups.toDF(column, "_merged_into"), column)
    return joined.withColumn(column, F.coalesce("_merged_into", column)).select(
        *df.columns
    )
