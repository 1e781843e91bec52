"""Directory operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """Hadoop path wrapper for file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString().rstrip("/")

    def holds(self, qualified_path: str) -> bool:
        """Return whether a fully qualified path is under this folder."""
        return qualified_path.startswith(f"{self.qualified}/")

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small new file and return its qualified path."""
        target = self / name
        stream = self._file_system.create(target._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return target.qualified

    def read_file(self, name: str) -> bytes:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, keyed by relative path."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        sizes = {status.getPath().toString(): status.getLen() for status in statuses}
        return {
            "/".join(path.split("/")[-depth:]): size for path, size in sizes.items()
        }

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden entries that Spark ignores."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Folder) -> None:
        """Move this folder with a single rename. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def temporary(self, prefix: str) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a staging subfolder that is hidden from readers and deleted on context exit."""
        staging_dir = (self / f"_staging-{uuid.uuid4().hex}").create()
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)
