"""Test that tables that are large in memory are not broadcast, regardless of their compressed size on disk."""

import re

import pytest

from tests.compare import get_physical_plan, rows
from watchloom.features.popularity import LOCAL_SCORE
from watchloom.operators.joins import lookup, sized_join
from watchloom.operators.sizing import estimated_bytes
from watchloom.storage.scratch import materialize


@pytest.mark.parametrize(
    "vector", ["binary(repeat('x', 11264))", "array_repeat(0.5D, 1408)"]
)
def test_wide_rows_are_not_broadcast_despite_small_file_size(spark, vector):
    lookup_df = materialize(spark.range(2000).selectExpr("id", f"{vector} AS vector"))
    assert estimated_bytes(lookup_df) < 1 << 20
    assert "Broadcast" not in get_physical_plan(
        lookup(spark.range(5000), lookup_df, "id")
    )
    assert "Broadcast" in get_physical_plan(
        lookup(spark.range(5000), lookup_df.filter("id < 100"), "id")
    )


@pytest.mark.parametrize("join", [lookup, sized_join])
@pytest.mark.parametrize(
    "key", ["string(id)", "struct(int(id % 7), struct(0, string(id)))"]
)
def test_narrow_rows_are_not_broadcast_when_hash_table_exceeds_limit(spark, join, key):
    lookup_df = materialize(spark.range(150_000).selectExpr(f"{key} AS key", "id"))
    assert estimated_bytes(lookup_df) < 10 << 20
    assert "Broadcast" not in get_physical_plan(
        join(lookup_df.select("key"), lookup_df, "key")
    )
    assert "Broadcast" in get_physical_plan(
        join(lookup_df.select("key"), lookup_df.filter("id < 30000"), "key")
    )
