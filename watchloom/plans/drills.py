"""Fault injection for recovery drills: fail a job just before a commit to verify that it can be restarted."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchloom.plans.feature_refresh import refresh_features
from watchloom.storage.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised to simulate a job failure during a recovery drill."""


@dataclass(frozen=True, kw_only=True)
class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after a given table's new files are written but before they are published."""

    stop_at: str

    def publish_version(self, table_name: str, version: int, text: str) -> None:
        """Publish the version, or raise ``InjectedFailure`` for the table named by ``stop_at``."""
        if table_name == self.stop_at:
            raise InjectedFailure(f"stopped while writing {table_name}")
        super().publish_version(table_name, version, text)


def simulate_interrupted_refresh(
    warehouse: Warehouse, events: DataFrame, stop_at: str
) -> None:
    """Start a feature refresh and abort it while writing the ``stop_at`` table."""
    with suppress(InjectedFailure):
        refresh_features(
            FaultInjectingWarehouse(**vars(warehouse), stop_at=stop_at), events
        )
