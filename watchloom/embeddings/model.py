"""Interface for the caller-supplied video embedding model, which runs inside Spark tasks.

A model takes a URI and a sequence of (start_sec, end_sec) segments and returns one vector per segment. It raises
``UnreadableVideoError`` for a file that can never be embedded. Any other error fails the run.
"""

import hashlib
import random
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from watchloom.storage.files import resolve_task_filesystem

EMBEDDING_SIZE = 1408
SEGMENTS_PER_REQUEST = 30

Segment = tuple[int, int]
Model = Callable[[str, Sequence[Segment]], Sequence[np.ndarray]]


class UnreadableVideoError(Exception):
    """The file is missing or cannot be decoded. It is recorded as failed and not retried."""


class ServiceBusyError(Exception):
    """The model service rejected a request that may succeed on retry."""


def hashed_model(uri: str, segments: Sequence[Segment]) -> np.ndarray:
    """Return deterministic unit vectors hashed from the URI and each segment's start, as a stub for dry runs."""
    digests = (
        hashlib.shake_128(f"{start}:{uri}".encode()).digest(EMBEDDING_SIZE // 8)
        for start, _ in segments
    )
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
        -1, EMBEDDING_SIZE
    )
    return (2.0 * bits - 1) / np.sqrt(EMBEDDING_SIZE)


@dataclass(frozen=True)
class ServiceModel:
    """A model that reads each file once and sends batches of segments to a service, with exponential backoff.

    Attributes:
        service: Takes a file's bytes and the segments, and returns their vectors or raises ``ServiceBusyError``.
        locate: Resolves an object's URI to its file location.
        attempts: Maximum attempts per request. The task then fails, so a busy service never marks a file as failed.
        first_wait: Maximum delay before the first retry, in seconds. Doubles with each retry.
    """

    service: Callable[[bytes, Sequence[Segment]], np.ndarray]
    locate: Callable[[str], str] = str
    attempts: int = 8
    first_wait: float = 1.0

    def __call__(self, uri: str, segments: Sequence[Segment]) -> list[np.ndarray]:
        content = self._read(uri)
        return [
            vector
            for batch in batched(segments, SEGMENTS_PER_REQUEST)
            for vector in self._ask(content, batch)
        ]

    def _ask(self, content: bytes, segments: Sequence[Segment]) -> np.ndarray:
        for attempt in range(self.attempts - 1):
            try:
                return self.service(content, segments)
            except ServiceBusyError:
                # Add jitter so that throttled tasks do not all retry at once.
                time.sleep(random.uniform(0.5, 1) * self.first_wait * 2**attempt)
        return self.service(content, segments)

    def _read(self, uri: str) -> bytes:
        filesystem, path = resolve_task_filesystem(self.locate(uri))
        try:
            with filesystem.open_input_file(path) as file:
                return file.read()
        except FileNotFoundError as error:
            raise UnreadableVideoError("file not found") from error
