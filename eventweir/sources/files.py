"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. All `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def entries(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, excluding marker and hidden files."""
        if not self.exists(name):
            return []
        names = [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        ]
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def usage(self, name: str) -> tuple[int, int]:
        """Return the number of files under a path and their total size in bytes."""
        summary = self._files.getContentSummary(self._at(name))
        return summary.getFileCount(), summary.getLength()

    def row_groups(self, name: str) -> int:
        """Return the number of row groups in a Parquet file."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(self._files.getConf(), self._at(name))
        ) as reader:
            return reader.getRowGroups().size()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. It must not already exist."""
        with self.publishing(name) as staging_path, closing(
            self._files.create(self._hadoop_path(staging_path), False)
        ) as stream:
            stream.write(content)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path for a file or directory, and rename it to `name` if the block succeeds."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        self._files.mkdirs(self._at(name).getParent())
        if self.exists(name) or not self._files.rename(
            self._at(staging_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class TemporaryFolder(Folder):
    """A new, uniquely named temporary directory. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._own_path = self._hadoop_path(self.path)
        self._files.mkdirs(self._own_path)
        self._files.deleteOnExit(self._own_path)

    def remove(self) -> None:
        """Delete the directory now instead of when Spark exits."""
        self._files.cancelDeleteOnExit(self._own_path)
        self._files.delete(self._own_path, True)
