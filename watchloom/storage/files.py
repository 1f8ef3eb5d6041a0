"""File system utilities built on Spark's Hadoop client, so that they work wherever Spark can write."""

from __future__ import annotations

import copy
from urllib.parse import quote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_task_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location to a PyArrow file system and path for use in tasks, which have no Hadoop client.

    Paths without a scheme refer to the task's local disk, regardless of Spark's default; see ``Location.uri``.
    """
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    scheme, _, rest = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._system.isDirectory(self._path)

    def children(self, pattern: str = "*") -> list[Location]:
        """List the entries matching a glob, sorted by name. The list is empty if the directory does not exist."""
        return [self / status.getPath().getName() for status in self._glob(pattern)]

    def has_child(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob."""
        return len(self._glob(pattern)) > 0

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modification_times(self) -> dict[str, float]:
        """Return each directory entry's modification time in epoch seconds, according to the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._glob("*")
        }

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        stream = self._system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        staging_file = copy.copy(self)
        staging_file.path += f".{uuid4().hex}.draft"
        staging_file.write_text(text)
        staging_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._system.mkdirs(self._path)

    def _glob(self, pattern: str) -> list[JavaObject]:
        return self._system.globStatus((self / pattern)._path) or []

    @property
    def _path(self) -> JavaObject:
        return self._as_path(self.path)


class TemporaryLocation:
    """A uniquely named temporary file or directory. These are the only paths the library ever deletes."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent / f"{prefix}-{uuid4().hex}"

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *exc_info: object) -> None:
        self.location._system.delete(self.location._path, True)

    def until_exit(self) -> Location:
        """Create a directory that is deleted on application exit rather than at the end of a ``with`` block."""
        self.location.make_folder()
        self.location._system.deleteOnExit(self.location._path)
        return self.location
