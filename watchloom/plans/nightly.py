"""Nightly refresh of the relation, user facts and event counts, followed by the four popularity rankings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.features import event_counts, popularity, relation, user_facts
from watchloom.features.popularity import WINDOWS
from watchloom.operators.merge import union_all
from watchloom.session import run_concurrently
from watchloom.sources.folders import read_user_exports
from watchloom.sources.inputs import EVENT_LOG, USER_SHARDS
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse


def run(
    warehouse: Warehouse, data_dir: str, as_of: datetime, exports: str | None = None
) -> DataFrame:
    """Refresh all seven tables and return a report with one row per table.

    Independent tables are written concurrently. A table whose refresh fails keeps its previous version.

    Args:
        exports: path to dated export directories to read instead of ``user_shards`` in ``data_dir``.
    """
    spark = warehouse.spark
    with warehouse.exclusive("nightly_refresh"):
        run_concurrently(
            spark,
            partial(refresh_viewing_tables, warehouse, data_dir, as_of, exports),
            partial(
                event_counts.refresh,
                warehouse,
                EVENT_LOG.read(spark, data_dir),
                as_of.date(),
            ),
        )
        run_concurrently(
            spark,
            *(
                partial(popularity.refresh_global, warehouse, as_of, days)
                for days in WINDOWS
            ),
            *(
                partial(popularity.refresh_local, warehouse, as_of, days)
                for days in WINDOWS
            ),
        )
    return union_all(
        [
            *(
                _summarize_table(feature.table(warehouse))
                for feature in (relation, user_facts, event_counts)
            ),
            *(
                _summarize_table(
                    popularity.global_table(warehouse, days), popularity.GLOBAL_SCORE
                )
                for days in WINDOWS
            ),
            *(
                _summarize_table(
                    popularity.local_table(warehouse, days), popularity.LOCAL_SCORE
                )
                for days in WINDOWS
            ),
        ]
    )


def refresh_viewing_tables(
    warehouse: Warehouse, data_dir: str, as_of: datetime, exports: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Refresh and return the relation and user facts tables, which all regional results depend on."""
    spark = warehouse.spark
    shards = (
        USER_SHARDS.read(spark, data_dir)
        if exports is None
        else read_user_exports(spark, exports)
    )
    run_concurrently(
        spark,
        partial(relation.refresh, warehouse, EVENT_LOG.read(spark, data_dir)),
        partial(user_facts.refresh, warehouse, shards, as_of.date()),
    )
    return relation.table(warehouse).read(), user_facts.table(warehouse).read()


def _summarize_table(table: Table, score_column: str | None = None) -> DataFrame:
    score = F.col(score_column) if score_column else F.lit(None).cast("double")
    return table.read().agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.avg(score).alias("mean_score"),
        F.max(score).alias("top_score"),
    )
