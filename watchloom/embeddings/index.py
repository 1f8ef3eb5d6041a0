"""The video index: embeddings that are valid for search, with their post metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.embeddings.model import EMBEDDING_SIZE
from watchloom.functions.objects import (
    has_valid_post_metadata,
    post_columns,
    has_duplicate_post_metadata,
)
from watchloom.operators.joins import sized_join
from watchloom.operators.ranking import first_per_group
from watchloom.session import run_concurrently
from watchloom.storage.tables import AppendTable, Table
from watchloom.storage.warehouse import Warehouse


def table(warehouse: Warehouse) -> AppendTable:
    """Return the append-only video index table."""
    return AppendTable(warehouse, "video_index")


def current_table(warehouse: Warehouse) -> Table:
    """Return the table of ``current_entries``, which supplies vectors to the content and serving jobs."""
    return Table(warehouse, "video_index_current")


def ambiguous_table(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table for rows with duplicate required metadata keys.

    These rows need manual repair. Each URI is reported once.
    """
    return AppendTable(warehouse, "video_index_ambiguous")


def has_full_vector() -> Column:
    """Check whether an embedding has the model's expected dimension."""
    return F.array_size("embedding") == EMBEDDING_SIZE


def is_indexable() -> Column:
    """Check whether an embedding row has a full-length vector and metadata that identifies exactly one post."""
    return has_full_vector() & has_valid_post_metadata(F.col("metadata"))


def entries(embeddings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the indexable rows with the index columns and any ``extra_columns``."""
    return embeddings.filter(is_indexable()).select(
        "uri", *extra_columns, *post_columns(F.col("metadata")), "embedding"
    )


def refresh(warehouse: Warehouse, embeddings: DataFrame) -> None:
    """Insert all indexable rows for new URIs. URIs that are already indexed never receive more rows."""
    ambiguous = embeddings.filter(has_duplicate_post_metadata(F.col("metadata"))).drop(
        "embedding"
    )
    run_concurrently(
        warehouse.spark,
        lambda: ambiguous_table(warehouse).insert_new(ambiguous, "uri"),
        lambda: table(warehouse).insert_new(
            entries(embeddings), "uri", keys_from=embeddings
        ),
    )


def refresh_current(
    warehouse: Warehouse, objects: DataFrame, embeddings: DataFrame
) -> DataFrame:
    """Rebuild and return the current index, under a dedicated lock because several jobs rebuild it."""
    with warehouse.exclusive("video_index_current"):
        target = current_table(warehouse)
        target.replace(current_entries(objects, embeddings))
    return target.read()


def current_entries(objects: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return the latest finite vector per segment of each file's current version, with its post metadata.

    The append-only index, by contrast, retains deleted files, replaced versions and duplicate rows. Ties on
    ``embedded_at`` are broken by taking the vector that sorts first.
    """
    version_keys = ["uri", "version_id"]
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    vectors = embeddings.filter(has_full_vector() & is_finite).select(
        *version_keys, "start_sec", "embedded_at", "embedding"
    )
    latest = first_per_group(
        vectors, [*version_keys, "start_sec"], [F.desc("embedded_at"), "embedding"]
    )
    current = sized_join(
        latest, objects.select(*version_keys, "metadata"), version_keys
    )
    return current.select(
        "uri", "start_sec", "embedded_at", *post_columns(F.col("metadata")), "embedding"
    )


def uri_report(indexed: DataFrame, new_embeddings: DataFrame) -> DataFrame:
    """Return one row per indexed URI with its row count, its post and whether it is in ``new_embeddings``."""
    uri_stats = indexed.groupBy("uri").agg(
        F.count("*").alias("index_rows"),
        F.min("post_id").alias("post_id"),
        F.min("canister_id").alias("canister_id"),
    )
    new_uris = new_embeddings.select("uri", F.lit(True).alias("is_new")).distinct()
    return uri_stats.join(new_uris, "uri", "left").select(
        "uri",
        "index_rows",
        F.col("is_new").isNotNull().alias("is_new"),
        "post_id",
        "canister_id",
    )


def coverage_report(objects: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return a status for every URI in either input: the first reason it cannot be indexed, or ``ready``."""
    count_exprs = {
        "embedding_rows": F.count("*"),
        "full_rows": F.count_if(has_full_vector()),
        "qualifying_rows": F.count_if(is_indexable()),
    }
    version_counts = embeddings.groupBy("uri", "version_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    listed_versions = objects.select(
        "uri", "version_id", F.lit(True).alias("is_listed")
    )
    is_listed = F.col("is_listed").isNotNull()
    uri_stats = (
        version_counts.join(listed_versions, ["uri", "version_id"], "full_outer")
        .groupBy("uri")
        .agg(
            F.bool_or(is_listed).alias("has_object"),
            F.bool_or(is_listed & F.col("embedding_rows").isNotNull()).alias(
                "is_current"
            ),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_exprs),
        )
    )
    status = (
        F.when(F.col("embedding_rows") == 0, "backlog")
        .when(~F.col("has_object"), "deleted")
        .when(~F.col("is_current"), "outdated")
        .when(F.col("full_rows") == 0, "failed")
        .when(F.col("qualifying_rows") == 0, "bad_metadata")
        .otherwise("ready")
    )
    return uri_stats.select("uri", status.alias("status"), *count_exprs)
