"""Path utilities for any file system Spark is configured for: local disk, HDFS or object storage."""

from __future__ import annotations

import re
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Data files, partition folders, markers such as _SUCCESS, checksums, and leftover staging folders.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_[A-Za-z]\w*|\..*\.crc|\.spark-staging-.*"
)


class Location:
    """A file or folder, accessed through the session's Hadoop file system client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def require(self, label: str) -> None:
        """Raise ``FileNotFoundError``, with ``label`` in the message, if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{label} not found at {self.path}")

    def first_data_file(self) -> Location | None:
        """Return this file, or the first file under this folder that Spark would read, if any."""
        root_uri = self.uri
        entries = self.file_system.listStatusIterator(self.hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            candidate = Location(self.spark, entry.getPath().toString())
            if candidate.path == root_uri or not entry.getPath().getName().startswith(
                ("_", ".")
            ):
                if file := (
                    candidate if entry.isFile() else candidate.first_data_file()
                ):
                    return file
        return None

    def tail(self, size: int) -> bytes:
        """Return the file's last ``size`` bytes, or the whole file if it is shorter."""
        length = self.file_system.getFileStatus(self.hadoop_path).getLen()
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            stream.seek(max(length - size, 0))
            return bytes(stream.readAllBytes())

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def any_entry(self) -> Location | None:
        """Return an arbitrary entry in the folder, or ``None`` if there are none."""
        for entry in self._entries():
            return self / entry.getPath().getName()
        return None

    def _entries(self):
        return self.file_system.listStatus(self.hadoop_path) if self.exists() else []

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_file = (
            Location(self.spark, self.hadoop_path.getParent().toString())
            / f".{uuid4().hex}"
        )
        with closing(self.file_system.create(temp_file.hadoop_path)) as stream:
            stream.write(text.encode())
        if self.exists() or not self.file_system.rename(
            temp_file.hadoop_path, self.hadoop_path
        ):
            raise FileExistsError(
                f"{self.path} was already written, perhaps by another run"
            )


def require_safe_to_overwrite(folder: Location) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything other than Spark output.

    This prevents a mistyped path from deleting unrelated files.
    """
    for name in folder.names():
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"refusing to replace {folder.path}: {name} is no job's output"
            )


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for ``path``, after checking that it is safe to overwrite."""
    require_safe_to_overwrite(Location(df.sparkSession, path))
    return df.write.mode("overwrite").option("path", str(path))
