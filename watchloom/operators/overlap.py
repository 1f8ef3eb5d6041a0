"""Exact top-k item similarity by Jaccard index over owner sets. No owners are dropped.

A regular owner adds 1 to each pair of their items. That is quadratic and infeasible for an owner of, say, a third of
all items. So owners of many items, the **hot owners** (``giants`` in column names), are never expanded into item
pairs, no matter how many hot owners there are:

* Items with the same hot owners share a **signature** (the ``kind`` column), and shared hot owners are counted per
  pair of signatures.
* For two items that share a regular owner, hot owners are counted only if the pair could reach the top k.
* Two items can also overlap through hot owners alone. Within a signature, the items with the fewest owners are then
  the best matches for every item, so each signature contributes only a few candidates. An item whose top k already
  scores well needs many shared hot owners to improve it, so its signature is matched on only its few smallest hot
  owners (prefix filtering).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.operators.joins import lookup
from watchloom.operators.ranking import rank_all, top_per_group
from watchloom.session import shuffle_partitions
from watchloom.storage.scratch import materialize, materialize_with_metrics

MIN_SHARED = 2
# An owner with more items than this is a hot owner.
BLOCK_SIZE = 256

_KIND_COLUMNS = ["kind", "other_kind"]


def top_similar_items(
    owner_items: DataFrame, limit: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each item's most similar items, ranked by Jaccard index, then shared owner count, then smallest id.

    Args:
        owner_items: materialized, distinct rows of non-null ``owner`` and ``item``.

    Returns:
        ``item``, ``list_position``, ``partner``, ``shared`` (at least ``MIN_SHARED``) and ``jaccard``.
    """
    hot_owners = materialize(
        owner_items.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > block_size)
    )
    flagged = lookup(owner_items, hot_owners, "owner")
    is_hot = F.isnotnull("size")
    digest = (
        F.bit_xor(F.when(is_hot, F.xxhash64(F.lit(half), "owner"))).alias(half)
        for half in ("high", "low")
    )
    signature = F.struct(F.count("size").alias("giants"), *digest).alias("kind")
    items = (
        flagged.groupBy("item")
        .agg(F.count("*").alias("owners"), signature)
        .filter(F.col("owners") >= MIN_SHARED)
    )
    items, metrics = materialize_with_metrics(
        items, most_giants=F.zeroifnull(F.max("kind.giants"))
    )
    entries = lookup(flagged, items, "item", "inner", skewed_like=owner_items)

    pairs = _pairs_via_regular_owners(entries.filter(~is_hot))
    if metrics["most_giants"]:
        signature_owners = materialize(
            entries.filter(is_hot).select("kind", "owner", "size").distinct()
        )
        pairs = _add_hot_owner_counts(materialize(pairs), signature_owners, limit)
        if metrics["most_giants"] >= MIN_SHARED:
            top_pairs = materialize(_top_pairs_per_item(pairs, limit))
            hot_pairs = _pairs_via_hot_owners(
                items.filter(F.col("kind.giants") >= MIN_SHARED),
                top_pairs,
                signature_owners,
                limit,
                block_size,
            )
            candidates = top_pairs.select(*hot_pairs.columns).union(hot_pairs)
            pairs = candidates.groupBy("one", "other").agg(
                F.max("shared").alias("shared")
            )
    return _top_pairs_per_item(pairs, limit).selectExpr(
        "one.item", "list_position", "other.item AS partner", "shared", "jaccard"
    )


def _item_entry() -> Column:
    """Build a struct of the item fields needed to score a pair. It sorts by owner count, then by id."""
    return F.struct("owners", "item", "kind")


def _jaccard(shared_count: Column) -> Column:
    return shared_count / (F.col("one.owners") + F.col("other.owners") - shared_count)


def _top_pairs_per_item(pairs: DataFrame, limit: int) -> DataFrame:
    scored = pairs.filter(F.col("shared") >= MIN_SHARED).withColumn(
        "jaccard", _jaccard(F.col("shared"))
    )
    return top_per_group(
        scored, ["one.item"], [F.desc("jaccard"), F.desc("shared"), "other.item"], limit
    )


def _jaccard_thresholds(top_pairs: DataFrame, limit: int) -> DataFrame:
    """Return the Jaccard index (``bar``) a new candidate must reach, for each ``item`` that has ``limit`` matches."""
    return top_pairs.filter(F.col("list_position") == limit).select(
        "one.item", F.col("jaccard").alias("bar")
    )


def _pairs_via_regular_owners(entries: DataFrame) -> DataFrame:
    """Return item pairs (``one``, ``other``) in both directions, with their count of ``shared`` regular owners."""
    # Each owner is a small row that explodes into many, so the partition count must not depend on input size.
    by_owner = entries.repartition(
        shuffle_partitions(entries.sparkSession), "owner"
    ).groupBy("owner")
    return (
        by_owner.agg(F.collect_list(_item_entry()).alias("entries"))
        .selectExpr("entries", "explode(entries) AS one")
        .selectExpr("one", "explode(entries) AS other")
        .filter("one.item < other.item")
        .groupBy("one", "other")
        .count()
        .selectExpr(
            "stack(2, one, other, other, one) AS (one, other)", "count AS shared"
        )
    )


def _add_hot_owner_counts(
    pairs: DataFrame, signature_owners: DataFrame, limit: int
) -> DataFrame:
    """Prune materialized pairs that cannot reach the top k, and add shared hot owners to ``shared`` for the rest."""
    with_thresholds = lookup(
        pairs.select("*", "one.item"),
        materialize(_jaccard_thresholds(_top_pairs_per_item(pairs, limit), limit)),
        "item",
    )
    max_shared = F.col("shared") + F.least("one.kind.giants", "other.kind.giants")
    candidates = with_thresholds.filter(
        (max_shared >= MIN_SHARED) & (_jaccard(max_shared) >= F.zeroifnull("bar"))
    )
    # Put the signature with fewer hot owners first, since that side is expanded to one row per hot owner.
    signature_columns = {
        "kind": F.least("one.kind", "other.kind"),
        "other_kind": F.greatest("one.kind", "other.kind"),
    }
    candidates = materialize(candidates.withColumns(signature_columns))
    with_counts = lookup(
        candidates,
        _count_common_hot_owners(
            candidates.select(*_KIND_COLUMNS).distinct(),
            signature_owners,
            signature_owners,
        ),
        _KIND_COLUMNS,
    )
    return with_counts.select(
        "one", "other", (F.col("shared") + F.zeroifnull("common")).alias("shared")
    )


def _count_common_hot_owners(
    signature_pairs: DataFrame, probe_owners: DataFrame, signature_owners: DataFrame
) -> DataFrame:
    """Count the ``probe_owners`` of each ``kind`` that ``other_kind`` also has. Pairs with none are omitted."""
    probes = lookup(
        signature_pairs, probe_owners.select("kind", "owner"), "kind", "inner"
    )
    other_owners = signature_owners.select("kind", "owner").toDF("other_kind", "owner")
    matched = lookup(
        materialize(probes), other_owners, other_owners.columns, "left_semi"
    )
    return materialize(
        matched.groupBy(*_KIND_COLUMNS).agg(F.count("*").alias("common"))
    )


def _pairs_via_hot_owners(
    items: DataFrame,
    top_pairs: DataFrame,
    signature_owners: DataFrame,
    limit: int,
    block_size: int,
) -> DataFrame:
    """Return pairs (``one``, ``other``) that could reach the top k on hot owners alone, with their ``shared`` count."""
    min_overlap = F.greatest(
        F.ceil(F.zeroifnull("bar") * F.col("owners") - 1e-6), F.lit(MIN_SHARED)
    )
    query_items = items.join(
        _jaccard_thresholds(top_pairs, limit), "item", "left"
    ).withColumn("needed", min_overlap)
    query_items = materialize(query_items.filter("needed <= kind.giants"))
    overlap_thresholds = materialize(
        query_items.groupBy("kind").agg(F.min("needed").alias("needed"))
    )

    # Prefix filter: a signature that shares ``needed`` hot owners must share one outside the largest ``needed - 1``.
    ranked = rank_all(
        lookup(signature_owners, overlap_thresholds, "kind", "inner"),
        ["kind"],
        ["size", "owner"],
    )
    in_prefix = F.col("rank") <= F.col("group_size") - F.col("needed") + 1
    prefix_counts = _count_cooccurrences(
        ranked.filter(in_prefix),
        signature_owners.filter(F.col("kind.giants") >= MIN_SHARED),
        block_size,
    )
    suffix_counts = _count_common_hot_owners(
        prefix_counts.select(*_KIND_COLUMNS),
        ranked.filter(~in_prefix),
        signature_owners,
    )
    overlaps = prefix_counts.join(suffix_counts, _KIND_COLUMNS, "left").withColumn(
        "shared", F.col("count") + F.zeroifnull("common")
    )

    top_items = top_per_group(items, ["kind"], ["owners", "item"], limit + 1).select(
        "kind", _item_entry()
    )
    top_items = materialize(top_items.toDF("other_kind", "other"))
    candidates = lookup(
        overlaps.filter("shared >= needed"),
        top_items,
        "other_kind",
        "inner",
        skewed_like=prefix_counts,
    )
    top_candidates = top_per_group(
        candidates, ["kind", "shared"], ["other"], limit + 1
    ).select("kind", "other", "shared")
    pairs = lookup(query_items, materialize(top_candidates), "kind", "inner")
    return pairs.filter("item != other.item").select(
        _item_entry().alias("one"), "other", "shared"
    )


def _count_cooccurrences(
    probe_owners: DataFrame, signature_owners: DataFrame, block_size: int
) -> DataFrame:
    """Count the ``probe_owners`` that each signature shares with every other, joining in blocks of signatures."""
    num_blocks = F.ceil(F.col("size") / block_size)
    num_partitions = shuffle_partitions(probe_owners.sparkSession)
    replicated = probe_owners.select(
        "owner",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        "kind",
        "needed",
    )
    salted = signature_owners.select(
        "owner", F.pmod(F.xxhash64("kind"), num_blocks), "kind"
    ).toDF("owner", "block", "other_kind")
    cooccurrences = replicated.repartition(num_partitions, "owner", "block").join(
        salted, ["owner", "block"]
    )
    return materialize(
        cooccurrences.filter("other_kind.giants >= needed")
        .groupBy(*_KIND_COLUMNS, "needed")
        .count()
    )
