"""Basic file operations on the file system that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sunledger.session import new_scratch_path


class Folder:
    """A folder on a Hadoop-compatible file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator[Folder]:
        """Create a scratch folder and delete it when the context exits."""
        folder = cls(spark, new_scratch_path(spark, prefix))
        temp_path = folder._hadoop_path(folder.path)
        folder._fs.mkdirs(temp_path)
        try:
            yield folder
        finally:
            folder._fs.delete(temp_path, True)

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small new file. An existing one is never overwritten."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or folder unless the destination exists, and return whether it was renamed."""
        return not self.exists(new_name) and self._fs.rename(
            self._at(name), self._at(new_name)
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
