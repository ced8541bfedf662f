"""Directory listing and small marker file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

# File name prefix of the data files that Spark writes.
DATA_FILE_PREFIX = "part-"


@dataclass(frozen=True)
class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        filesystem, path = self.resolve()
        return filesystem.exists(path)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with `prefix`, or [] if the directory is missing."""
        return [status.getPath().getName() for status in self._entries(prefix)]

    def last_name(self) -> str | None:
        """Return the last entry name in sort order, or None, without fetching the other names."""
        entries = self._entries("")
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def write_text(self, text: str = "") -> None:
        filesystem, path = self.resolve()
        stream = filesystem.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent_dir}/.draft-{name}")
        temp_file.write_text(text)
        filesystem, path = self.resolve()
        if not filesystem.rename(temp_file.resolve()[1], path):
            raise OSError(f"Could not create {self.path}")

    def read_text(self) -> str:
        filesystem, path = self.resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def resolve(self) -> tuple:
        """Return the Hadoop FileSystem and Path objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def _entries(self, prefix: str) -> Sequence:
        filesystem, pattern = (self / f"{prefix}*").resolve()
        return filesystem.globStatus(pattern)
