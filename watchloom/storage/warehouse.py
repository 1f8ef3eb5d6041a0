"""The root folder for a set of tables, with lease-based locking to prevent concurrent runs."""

from __future__ import annotations

import random
import time
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import lru_cache
from threading import Event, Thread

from pyspark.sql import SparkSession

from watchloom.storage.files import Location, TemporaryLocation
from watchloom.storage.scratch import scratch_path

_MAX_BACKOFF_SECONDS = 2

_cached_location = lru_cache(Location)


class ConcurrentRunError(RuntimeError):
    """Raised when another run is writing to the same tables."""


@dataclass(frozen=True)
class Warehouse:
    """A root folder with one subfolder per table.

    Attributes:
        lock_lease: how long a lock remains valid if its holder crashes without releasing it.
        lock_wait: the timeout for acquiring a lock.
    """

    spark: SparkSession
    path: str
    lock_lease: timedelta = timedelta(minutes=10)
    lock_wait: timedelta = timedelta(0)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that is deleted when the application exits."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def folder(self, name: str) -> Location:
        """Return the location of a warehouse subfolder."""
        return _cached_location(self.spark, self.path) / name

    def latest_version(self, table: str) -> str | None:
        """Read a table's latest version file, if any. Versions are consecutive from 1, allowing exponential search."""

        def is_missing(version: int) -> bool:
            return not self._version_file(table, version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._version_file(table, latest).read_text() if latest else None

    def publish_version(self, table: str, version: int, text: str) -> None:
        """Commit a table version, making it visible to readers."""
        try:
            self._version_file(table, version).publish_text(text)
        except FileExistsError as error:
            raise ConcurrentRunError(f"{table} was changed by another run") from error

    @contextmanager
    def exclusive(self, name: str) -> Iterator[None]:
        """Acquire an exclusive lock on a job or a table with multiple writers, or raise ``ConcurrentRunError``.

        Each run writes its lock file before checking for others, so at least one of two racing runs backs off.
        """
        lock_folder = self.folder("_locks") / name
        deadline = time.monotonic() + self.lock_wait.total_seconds()
        while True:
            with TemporaryLocation(lock_folder, "claim") as lock_file:
                lock_file.write_text("")
                mtimes = lock_folder.modification_times()
                expiry_cutoff = (
                    mtimes.pop(lock_file.name) - self.lock_lease.total_seconds()
                )
                conflicting_locks = [
                    filename
                    for filename, mtime in mtimes.items()
                    if mtime >= expiry_cutoff
                ]
                if not conflicting_locks:
                    with _lock_heartbeat(lock_file, self.lock_lease / 4):
                        yield
                    return
            if time.monotonic() >= deadline:
                raise ConcurrentRunError(
                    f"{name} is in use; the claim on it is {(lock_folder / conflicting_locks[0]).path}"
                )
            # Back off with jitter so competing runs do not retry at the same time.
            time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))

    def _version_file(self, table: str, version: int) -> Location:
        return self.folder(table) / "versions" / f"{version:012d}.json"


@contextmanager
def _lock_heartbeat(claim: Location, interval: timedelta) -> Iterator[None]:
    stop_event = Event()

    def renew_lease() -> None:
        while not stop_event.wait(interval.total_seconds()):
            claim.write_text("")

    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
