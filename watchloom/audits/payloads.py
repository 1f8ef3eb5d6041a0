"""Parse watch, like and share payloads into typed columns and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.session import run_concurrently
from watchloom.sources.events import (
    INTERACTION_EVENTS,
    MAX_PERCENTAGE,
    WATCH,
    is_event,
    with_payload,
)
from watchloom.storage.scratch import materialize
from watchloom.storage.tables import Table
from watchloom.storage.warehouse import Warehouse

TYPED_COLUMNS = (
    "event",
    "user_id",
    "video_id",
    "percentage_watched",
    "event_ts",
    "received_at",
)


def typed_table(warehouse: Warehouse) -> Table:
    """Return the table of rows that passed validation."""
    return Table(warehouse, "typed_events")


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of rows that failed validation, with their ``problem`` and raw ``params``."""
    return Table(warehouse, "quarantined_events")


def classify(events: DataFrame) -> DataFrame:
    """Parse interactions and record the first failed check in ``problem``. Invalid rows keep their raw ``params``."""
    percentage = F.col("percentage_watched")
    problem = (
        F.when(~F.col("is_well_formed"), "bad_json")
        .when(F.isnull("user_id"), "no_user")
        .when(F.isnull("video_id"), "no_video")
        .when(F.isnull("event_ts"), "no_time")
        .when(is_event(WATCH) & percentage.isNull(), "bad_percentage")
        .when(is_event(WATCH) & (percentage > MAX_PERCENTAGE), "over_100")
    )
    classified = with_payload(
        events.filter(F.col("event").isin(*INTERACTION_EVENTS))
    ).withColumn("problem", problem)
    return classified.select(
        *TYPED_COLUMNS,
        "problem",
        F.when(F.isnotnull("problem"), F.col("params")).alias("params")
    )


def refresh(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the typed and quarantine tables, parsing the event log only once."""
    classified = materialize(classify(events))
    is_valid = F.isnull("problem")
    run_concurrently(
        warehouse.spark,
        lambda: typed_table(warehouse).replace(
            classified.filter(is_valid).select(*TYPED_COLUMNS)
        ),
        lambda: quarantine_table(warehouse).replace(classified.filter(~is_valid)),
    )
