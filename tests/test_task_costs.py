"""Tests for task memory usage and shuffle volume in vector and ranking jobs."""

import itertools
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tests.compare import rows, traffic
from watchloom.operators import ranking
from watchloom.storage.scratch import materialize


@pytest.fixture
def traced_bytes():
    """Yield a function that returns the current and peak traced memory in bytes."""
    tracemalloc.start()
    yield tracemalloc.get_traced_memory
    tracemalloc.stop()


def test_top_unseen_items_does_not_shuffle_every_output_row(spark):
    rankings = ranking.rank_all(
        spark.range(100).selectExpr("0 AS list", "id AS item"), ["list"], ["item"]
    )
    users = materialize(spark.range(5000).selectExpr("id AS reader", "0 AS list"))
    seen_items = materialize(spark.range(50).selectExpr("id AS reader", "id AS item"))
    with traffic(spark) as metrics:
        assert (
            ranking.top_unseen_items(users, rankings, seen_items, 10).count() == 50_000
        )
    assert metrics["shuffled"] < 10_000
