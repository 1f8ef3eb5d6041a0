"""Compare the generic operators with brute-force implementations on skewed data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import get_physical_plan, rows
from tests.made_up import june
from watchloom.operators import graphs, joins, overlap, ranking, sequences
from watchloom.operators.merge import MergeKey, sum_assignments, merge, new, old
from watchloom.storage.scratch import materialize


@pytest.fixture
def stored(spark):
    return lambda values, schema: materialize(spark.createDataFrame(values, schema))


def test_merge_assignments_use_pre_update_values(spark):
    schema = "id string, total int, previous int, note string"
    target_df = spark.createDataFrame(
        [("a", 1, 0, "x"), ("b", 2, 0, "x"), (None, 3, 0, "x")], schema
    )
    source_df = spark.createDataFrame(
        [("a", 10, 0, None), ("c", 20, 0, "y"), (None, 30, 0, "y")], schema
    )
    on_match = sum_assignments("total") | {"previous": old("total") + new("previous")}
    keyed_rows = [("a", 11, 1, None), ("b", 2, 0, "x"), ("c", 20, 0, "y")]
    assert rows(merge(target_df, source_df, MergeKey(("id",)), on_match)) == [
        (None, 3, 0, "x"),
        (None, 30, 0, "y"),
        *keyed_rows,
    ]
    assert rows(
        merge(target_df, source_df, MergeKey(("id",), nulls_match=True), on_match)
    ) == [(None, 33, 3, "y"), *keyed_rows]


def test_merge_fails_when_multiple_source_rows_match_a_target_row(stored):
    target_df = stored([(0,)], "id int")
    key = MergeKey(("id",))
    assert rows(merge(target_df, stored([(7,), (7,)], "id int"), key)) == [
        (0,),
        (7,),
        (7,),
    ]
    with pytest.raises(PySparkException, match="matches several"):
        rows(merge(target_df, target_df.union(target_df), key))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(stored, no_broadcasts, how):
    skewed_df = stored(
        [(["hot", None, str(i % 40)][i % 3], i) for i in range(900)],
        "key string, n int",
    )
    lookup_df = stored(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)],
        "key string, value int",
    )
    assert rows(joins.lookup(skewed_df, lookup_df, "key", how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salting_splits_only_hot_keys(spark):
    skewed_df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key"), "id"
    )
    salter = joins.KeySalter(skewed_df, ["key"])
    bucket_counts = rows(salter.deal(skewed_df).groupBy(*salter.join_keys).count())
    assert max(size for _, _, size in bucket_counts) < 30_000 / 8
    assert {key for key, salt, _ in bucket_counts if salt} == {-1}


def test_salting_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        joins.KeySalter(spark.range(9), ["id"]).repeat(
            spark.range(9).selectExpr("int(id) AS id")
        )


def test_repeated_lookup_shuffles_only_the_lookup_table(stored, no_broadcasts):
    skewed_df = stored([(i % 3 and i % 50, i) for i in range(600)], "key int, n int")
    lookup_df = stored([(key, -key) for key in range(40)], "key int, value int")
    with joins.repeated_lookup(skewed_df, "key") as join_lookup:
        assert rows(join_lookup(lookup_df)) == rows(skewed_df.join(lookup_df, "key"))
        plan_above_cache = get_physical_plan(join_lookup(lookup_df)).split(
            "InMemoryTableScan"
        )[0]
        assert "Join" in plan_above_cache
        assert "Exchange" not in plan_above_cache


def test_top_per_group_limits_before_the_shuffle(stored):
    top_df = ranking.top_per_group(
        stored([(i % 2, i) for i in range(50)], "g int, n int"), ["g"], ["n"], 2
    )
    assert rows(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]


def test_rank_all_handles_groups_spanning_partitions(spark, stored, no_coalescing):
    values = [(["hot", "hot", None, str(i % 7)][i % 4], i) for i in range(2000)]
    groups = defaultdict(list)
    for group, value in reversed(values):
        groups[group].append(value)
    expected = {
        (group, n, rank, len(ns))
        for group, ns in groups.items()
        for rank, n in enumerate(ns, start=1)
    }
    assert (
        set(
            rows(
                ranking.rank_all(
                    stored(values, "g string, n int"), ["g"], [F.desc("n")]
                )
            )
        )
        == expected
    )


def test_top_unseen_items_searches_to_end_of_long_list(stored, no_broadcasts):
    items_df = stored([("long", item) for item in range(9000)], "list string, item int")
    ranked_df = ranking.rank_all(items_df, ["list"], ["item"])
    readers_df = stored(
        [("avid", "long"), ("new", "long"), ("lost", "none")],
        "reader string, list string",
    )
    seen_df = stored(
        [("avid", item) for item in range(-5, 9000) if item not in (4096, 8999)],
        "reader string, item int",
    )
    actual = rows(
        ranking.top_unseen_items(readers_df, ranked_df, seen_df, 3),
        "reader",
        "list_position",
        "item",
    )
    assert actual == [
        ("avid", 1, 4096),
        ("avid", 2, 8999),
        ("new", 1, 0),
        ("new", 2, 1),
        ("new", 3, 2),
    ]


def random_boundary_timestamps(rng, count):
    step = timedelta(minutes=5)
    epsilon = timedelta(microseconds=1)
    return [
        june(1) + rng.randrange(60) * step + rng.choice([-1, 0, 0, 1]) * epsilon
        for _ in range(count)
    ]


def test_consecutive_pairs_span_time_buckets_and_respect_max_gap(spark):
    rng = random.Random(2)
    max_gap = timedelta(minutes=10)
    values = [
        (rng.choice("aaabc"), time, rng.choice("xyz"))
        for time in random_boundary_timestamps(rng, 150)
    ]
    pairs = itertools.pairwise(sorted(set(values)))
    expected = sorted(
        (a[0], a[2], b[2]) for a, b in pairs if a[0] == b[0] and b[1] - a[1] <= max_gap
    )
    df = spark.createDataFrame(values * 2, "key string, at timestamp_ntz, video string")
    assert (
        rows(sequences.consecutive_pairs(df, ["key"], "at", "video", max_gap))
        == expected
    )


def test_count_and_max_in_window_has_inclusive_bounds(spark):
    rng = random.Random(3)
    radius = timedelta(minutes=10)
    anchors = sorted(
        {(rng.choice("aabc"), time) for time in random_boundary_timestamps(rng, 120)}
    )
    events = [
        (rng.choice("aaab"), time, rng.randrange(100))
        for time in random_boundary_timestamps(rng, 150)
    ]
    expected = []
    for key, time in anchors:
        in_window = [
            value
            for event_key, event_time, value in events
            if event_key == key and abs(event_time - time) <= radius
        ]
        expected.append((key, time, len(in_window), max(in_window, default=None)))
    schema = "key string, time timestamp_ntz"
    input_dfs = spark.createDataFrame(anchors, schema), spark.createDataFrame(
        events, f"{schema}, value int"
    )
    actual_df = sequences.count_and_max_in_window(*input_dfs, ["key"], radius)
    assert rows(actual_df) == expected
    assert "Join" not in get_physical_plan(actual_df)


def brute_force_neighbors(owner_items, limit):
    owners = defaultdict(set)
    for owner, item in owner_items:
        owners[item].add(owner)
    for item in sorted(owners):
        shared = {
            other: len(owners[item] & owners[other])
            for other in owners
            if other != item
        }
        jaccard = {
            other: count / len(owners[item] | owners[other])
            for other, count in shared.items()
            if count >= 2
        }
        top_neighbors = sorted(
            (-similarity, -shared[other], other)
            for other, similarity in jaccard.items()
        )[:limit]
        for rank, (*_, other) in enumerate(top_neighbors, start=1):
            yield item, rank, other, shared[other], jaccard[other]


@pytest.mark.parametrize("block_size", [256, 60, 30, 8, 1])
def test_top_similar_items_matches_brute_force_for_any_block_size(stored, block_size):
    rng = random.Random(4)
    sizes = [76, 56, 40, 24, 16, *rng.choices([1, 2, 3, 5], k=90)]
    owner_items = [
        (f"o{owner}", f"i{item}")
        for owner, size in enumerate(sizes)
        for item in rng.sample(range(80), size)
    ]
    actual_df = overlap.top_similar_items(
        stored(owner_items, "owner string, item string"), 4, block_size
    )
    assert rows(actual_df) == list(brute_force_neighbors(owner_items, 4))


def test_top_similar_items_matches_brute_force_with_many_heavy_owners(stored):
    rng = random.Random(6)
    sizes = [*rng.choices(range(9, 40), k=200), *rng.choices([2, 3, 8], k=150)]
    owner_items = [
        (f"o{owner}", f"i{item}")
        for owner, size in enumerate(sizes)
        for item in rng.sample(range(150), size)
    ]
    actual_df = overlap.top_similar_items(
        stored(owner_items, "owner string, item string"), 10, block_size=8
    )
    assert rows(actual_df) == list(brute_force_neighbors(owner_items, 10))


def test_top_similar_items_avoids_pair_explosion_with_many_heavy_owners(spark):
    """Enumerating every item pair for these 200 owners would produce five billion rows."""
    items_df = spark.range(10_000).select(
        "id", F.format_string("%05d", "id").alias("item")
    )
    owner_items_df = materialize(
        items_df.selectExpr("explode(sequence(1, 100 + id % 2 * 100)) AS owner", "item")
    )
    assert rows(
        overlap.top_similar_items(owner_items_df, 1)
        .groupBy("partner", "shared")
        .count()
    ) == [
        ("00000", 100, 4999),
        ("00001", 200, 4999),
        ("00002", 100, 1),
        ("00003", 200, 1),
    ]


def test_top_similar_items_avoids_pair_explosion_when_owners_have_all_items(spark):
    items_df = spark.range(60_000).select(F.format_string("%05d", "id").alias("item"))
    owner_items_df = materialize(
        items_df.select(
            F.explode(F.lit(["one", "two", "three"])).alias("owner"), "item"
        )
    )
    neighbor_counts_df = (
        overlap.top_similar_items(owner_items_df, 2)
        .groupBy("partner", "shared")
        .count()
    )
    assert rows(neighbor_counts_df) == [
        ("00000", 3, 59_999),
        ("00001", 3, 59_999),
        ("00002", 3, 2),
    ]


@pytest.mark.parametrize("links_at_once", [10, 1000])
def test_connected_components_handles_long_chains(stored, links_at_once):
    chain = random.Random(5).sample(range(300), 300)
    star = [(500, leaf) for leaf in range(400, 450)]
    pair = [(901, 900), (900, 901)]
    edges_df = stored(
        [*itertools.pairwise(chain), *star, *pair], "source int, target int"
    )
    components_df = graphs.connected_components(edges_df, links_at_once)
    assert Counter(rows(components_df, "component", "component_size")) == {
        (0, 300): 300,
        (400, 51): 51,
        (900, 2): 2,
    }


def test_page_rank_handles_hub_rank_sink_and_dangling_node(stored, no_broadcasts):
    edges = [(node, 0, 0.5) for node in range(1, 30)] + [
        (node, node + 1, 0.5) for node in range(1, 30)
    ]
    edges += [(0, 31, 0.9), (0, 1, 0.1), (31, 32, 1.0), (32, 31, 1.0)]
    transitions = np.zeros((33, 33))
    for source, target, weight in edges:
        transitions[target, source] = weight
    transitions[:, 30] = 1 / 33
    expected = np.linalg.solve(np.eye(33) - 0.85 * transitions, np.full(33, 0.15 / 33))
    ranks_df = graphs.page_rank(stored(edges, "source int, target int, weight double"))
    assert [rank for _, rank in rows(ranks_df, "node", "rank")] == pytest.approx(
        expected, rel=1e-3
    )
