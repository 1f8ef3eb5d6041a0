"""User regions table, maintained from a raw change feed that may contain multiple rows per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.operators.joins import lookup
from watchloom.storage.scratch import materialize
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse


def table(warehouse: Warehouse) -> Table:
    """Return the table of ``user_id`` and ``region`` rows."""
    return Table(warehouse, "user_regions")


def conflicts_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table of rows rejected from the latest change feed."""
    return Table(warehouse, "user_region_conflicts")


def checked_upsert(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert a change feed, quarantining the rows of existing users who appear in it more than once.

    There is no way to tell which duplicate is correct, so those users keep their current region. All rows for
    new users are inserted. Every stored row records its ``outcome`` (kept, updated, conflict or inserted) and
    ``source_rows``, the number of feed rows for its user.
    """
    target = table(warehouse)
    current = target.read().select("user_id", "region")
    existing_users = current.select(
        "user_id", F.lit(True).alias("is_stored")
    ).distinct()
    feed_summary = feed.groupBy("user_id").agg(
        F.count("*").alias("source_rows"), F.max("region").alias("offered")
    )
    feed_summary = materialize(feed_summary.join(existing_users, "user_id", "left"))

    source_rows = F.zeroifnull("source_rows")
    is_stored = F.col("is_stored")
    enriched_feed = lookup(feed, feed_summary, "user_id")
    conflicts_table(warehouse).replace(
        enriched_feed.filter(is_stored & (source_rows > 1)).select(*feed.columns)
    )

    existing_rows = lookup(current, feed_summary, "user_id").select(
        "user_id",
        F.when(source_rows == 1, F.col("offered"))
        .otherwise(F.col("region"))
        .alias("region"),
        F.when(source_rows == 0, "kept")
        .when(source_rows == 1, "updated")
        .otherwise("conflict")
        .alias("outcome"),
        source_rows.alias("source_rows"),
    )
    inserted_rows = enriched_feed.filter(is_stored.isNull()).withColumn(
        "outcome", F.lit("inserted")
    )
    target.replace(
        existing_rows.unionByName(inserted_rows.select(*existing_rows.columns))
    )
