"""Skew-aware joins that salt hot keys and broadcast only tables that fit the broadcast threshold in memory."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.operators.sizing import fits_broadcast
from watchloom.session import shuffle_partitions
from watchloom.storage.scratch import materialize

# A key is hot if it alone would fill half of an average shuffle partition.
_SALT_BUCKETS_PER_TASK = 2
# Fraction of rows sampled to detect hot keys. The join itself always uses all rows.
_SAMPLE_FRACTION = 0.02
# Any key beyond this limit accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def shuffled_join(
    left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join. By default, Spark broadcasts either side if it is small on disk."""
    return left.join(right.hint("merge"), on, how)


def sized_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup``, without skew handling. ``table`` is broadcast if it fits; ``rows`` never is."""
    return (
        rows.join(F.broadcast(table), on, how)
        if fits_broadcast(table, on)
        else shuffled_join(rows, table, on, how)
    )


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Materialize the rows of ``table`` that match ``keys_df``. With few distinct keys, the result can be broadcast."""
    return materialize(
        sized_join(table, materialize(keys_df.distinct()), keys_df.columns, "left_semi")
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has one or a few rows per key.

    ``table`` is broadcast if it fits the session's broadcast threshold; ``rows`` never is. Otherwise the join is
    shuffled with its hot keys salted, which takes an extra pass over the keys of ``rows``.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        skewed_like: a materialized DataFrame to sample for hot keys when ``rows`` is expensive to compute. It only
            needs a subset of the join key columns.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table, join_keys):
        return rows.join(F.broadcast(table), join_keys, how)
    salter = KeySalter(rows if skewed_like is None else skewed_like, join_keys)
    return shuffled_join(
        salter.deal(rows), salter.repeat(table), salter.join_keys, how
    ).drop(KeySalter.COLUMN)


def bucketed_lookup(
    rows: DataFrame, table: DataFrame, key: str, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Run a left ``lookup`` against a table bucketed by its unique key, without shuffling the table.

    Salting would change the join key and defeat the bucketing. Instead, the table's rows for the hot keys (at most
    ``_MAX_HOT_KEYS``) are broadcast. Hot-key rows pass through the bucketed join evenly distributed and unmatched.
    """
    if fits_broadcast(table, key):
        return rows.join(table, key, "left")
    key_hashes = (rows if skewed_like is None else skewed_like).select(
        F.xxhash64(key).alias("key")
    )
    is_hot = F.xxhash64(key).isin(list(_salt_counts_by_key(key_hashes)))
    values = F.struct(*table.drop(key).columns)
    routing_key = F.when(
        is_hot, F.hash(*rows.columns).cast(table.schema[key].dataType)
    ).otherwise(F.col(key))
    bucketed = table.select(F.col(key).alias("_bucketed_by"), values.alias("_ordinary"))
    return (
        shuffled_join(
            rows.withColumn("_route", routing_key),
            bucketed,
            F.expr("_route = _bucketed_by") & ~is_hot,
            "left",
        )
        .join(
            F.broadcast(table.filter(is_hot).select(key, values.alias("_hot"))),
            key,
            "left",
        )
        .withColumn("_found", F.coalesce("_ordinary", "_hot"))
        .select(*rows.columns, "_found.*")
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs an inner ``lookup`` of the same materialized rows, for iterative algorithms.

    The rows are salted, shuffled and sorted once and then cached, so each join shuffles only the lookup table. If an
    executor is lost, its partitions are recomputed from the materialized rows.
    """
    if fits_broadcast(rows, key):
        yield lambda table: rows.join(table, key)
        return
    salter = KeySalter(rows, [key])
    salted = salter.deal(rows).repartition(
        shuffle_partitions(rows.sparkSession), *salter.join_keys
    )
    cached = salted.sortWithinPartitions(*salter.join_keys).persist()
    try:
        yield lambda table: cached.join(salter.repeat(table), salter.join_keys).drop(
            KeySalter.COLUMN
        )
    finally:
        cached.unpersist()


class KeySalter:
    """Detects hot keys (including null) on the large side of a join and splits each into enough salt buckets."""

    COLUMN = "_salt"

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._key_types = [(name, dtype) for name, dtype in rows.dtypes if name in keys]
        key_hash = F.xxhash64(*dict(self._key_types))
        salt_counts = _salt_counts_by_key(rows.select(key_hash.alias("key")))
        entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
        self._pieces = (
            F.coalesce(F.try_element_at(F.expr(f"map({entries})"), key_hash), F.lit(1))
            if salt_counts
            else None
        )
        self.join_keys = [*keys, self.COLUMN] if salt_counts else list(keys)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row of the large side a deterministic salt derived from the row's hash."""
        return self._with_salt(
            rows, lambda num_salts: F.pmod(F.hash(*rows.columns), num_salts)
        )

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row of the lookup table once per salt value of its key."""
        if not set(self._key_types) <= set(table.dtypes):
            raise TypeError(
                f"keys hash alike only if both sides have the same types, here {self._key_types}"
            )
        return self._with_salt(
            table, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        return (
            df
            if self._pieces is None
            else df.withColumn(self.COLUMN, salt_fn(self._pieces))
        )


def _salt_counts_by_key(key_hashes: DataFrame) -> dict[int, int]:
    sample_counts = (
        key_hashes.sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
        .filter("count > 1")
    )
    counts_by_key = dict(
        sample_counts.orderBy(F.desc("count"), "key").head(_MAX_HOT_KEYS + 1)
    )
    bucket_size = counts_by_key.pop(None, 0) / (
        _SALT_BUCKETS_PER_TASK * shuffle_partitions(key_hashes.sparkSession)
    )
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts_by_key.items()
        if count > bucket_size
    }
