"""Ranking within groups of any size. None of these operators collects a whole group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchloom.operators.joins import lookup, filter_by_keys, shuffled_join, sized_join
from watchloom.storage.scratch import materialize

Ordering = Sequence[Column | str]

# Chunk size: the number of list positions that one row represents before they are expanded.
_POSITIONS_PER_ROW = 4096


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``list_position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies the limit before
    the shuffle, so each task writes at most that many rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("list_position", position).filter(
        F.col("list_position") <= limit
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, group_by, order_by, 1).drop("list_position")


def rank_all(df: DataFrame, group_by: Sequence[str], order_by: Ordering) -> DataFrame:
    """Add each row's consecutive, 1-based ``rank`` within its group, and its ``group_size``.

    Rows are range-partitioned, sorted and numbered within each partition. Only the per-partition counts need a
    cumulative sum. ``order_by`` must have no ties, so that a recomputed partition is numbered identically.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    block_id = F.struct(
        F.spark_partition_id().alias("number"),
        F.struct(F.lit(0).alias("all"), *group_by).alias("group"),
    )
    numbered = materialize(
        partitioned.withColumns(
            {"_block": block_id, "_serial": F.monotonically_increasing_id()}
        )
    )

    group_window = Window.partitionBy("_block.group")
    block_sizes = numbered.groupBy("_block").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    offsets = block_sizes.select(
        "_block",
        (
            F.sum("size").over(group_window.orderBy("_block.number"))
            - F.col("last_serial")
        ).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    rank = F.col("_serial") + F.col("_offset")
    return sized_join(numbered, materialize(offsets), "_block").select(
        *df.columns, rank.alias("rank"), "group_size"
    )


def top_unseen_items(
    readers: DataFrame, ranked_lists: DataFrame, seen: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` unseen items in each reader's list, however low they rank.

    Readers are never joined to entire lists. A reader who has seen n items of their list needs only its first
    n + ``limit`` positions, so the cost is linear in the number of readers and seen items. Each reader's ranks stay
    in one array until the final step, and are then joined only to the list entries that some reader needs.

    Args:
        readers: one row per ``reader``, with their non-null ``list``.
        ranked_lists: output of ``rank_all``, grouped by ``list``, with an ``item`` column.
        seen: pairs of ``reader`` and ``item``.

    Returns:
        ``reader``, ``list_position`` and the columns of ``ranked_lists``.
    """
    ranked_lists = materialize(ranked_lists)
    seen_with_list = lookup(seen, readers, "reader", "inner")
    seen_ranks = lookup(
        seen_with_list,
        ranked_lists.select("list", "item", "rank"),
        ["list", "item"],
        "inner",
        skewed_like=seen,
    )
    unseen_ranks = materialize(
        _find_unseen_ranks(materialize(seen_ranks.select("reader", "rank")), limit)
    )

    default_ranks = F.sequence(F.lit(1).cast("long"), F.lit(limit))
    ranks = F.posexplode(F.coalesce("free", default_ranks)).alias("index", "rank")
    reader_ranks = materialize(sized_join(readers, unseen_ranks, "reader", "left"))
    exploded = (
        reader_ranks.select("reader", "list", ranks)
        .withColumn("list_position", F.col("index") + 1)
        .drop("index")
    )
    required_items = filter_by_keys(
        ranked_lists,
        reader_ranks.select("list", "free")
        .distinct()
        .select("list", ranks)
        .drop("index"),
    )
    return lookup(exploded, required_items, ["list", "rank"], "inner")


def _find_unseen_ranks(seen_ranks: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` unseen ranks as ``free``, only for readers who have seen one of the top ``limit``."""
    start = F.col("start")
    depth = F.col("depth")
    chunk_size = _POSITIONS_PER_ROW
    search_depths = seen_ranks.groupBy("reader").agg(
        (F.count("*") + limit).alias("depth"), F.min("rank").alias("best")
    )
    chunk_starts = F.explode(F.sequence(F.lit(1), depth, F.lit(chunk_size)))
    chunks = search_depths.filter(F.col("best") <= limit).withColumn(
        "start", chunk_starts
    )
    rank_chunk_start = (F.col("rank") - (F.col("rank") - 1) % chunk_size).alias("start")
    seen_by_chunk = seen_ranks.groupBy("reader", rank_chunk_start).agg(
        F.collect_set("rank").alias("taken")
    )
    unseen = F.array_except(
        F.sequence(start, F.least(start + (chunk_size - 1), depth)),
        F.coalesce("taken", F.array()),
    )
    top_unseen = F.slice(
        F.sort_array(F.flatten(F.collect_list(F.slice(unseen, 1, limit)))), 1, limit
    )
    return (
        shuffled_join(chunks, seen_by_chunk, ["reader", "start"], "left")
        .groupBy("reader")
        .agg(top_unseen.alias("free"))
    )
